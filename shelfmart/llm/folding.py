"""Normalise obfuscated spelling: ``Ｓtupіd``, ``$tup1d`` and ``stupid`` map to the same word."""

import unicodedata

import numpy as np
import pyarrow as pa

from shelfmart.llm.arrays import (
    Ragged,
    to_code_points,
    find_flagged_runs,
    concat_ranges,
)

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    **{
        "a": "аАαΑɑ",
        "b": "ВΒ",
        "c": "сСϲ",
        "d": "ԁđ",
        "e": "еЕεΕ",
        "g": "ɡ",
        "h": "һНΗ",
    },
    **{
        "i": "іІιΙı",
        "j": "јЈ",
        "k": "кКκΚ",
        "l": "ӏł",
        "m": "мМΜ",
        "n": "Ν",
        "o": "оОοΟø",
    },
    **{"p": "рРρΡ", "s": "ѕЅ", "t": "тТτΤ", "u": "υ", "v": "ν", "w": "ԝ", "x": "хХχΧ"},
    **{"y": "уУΥ", "z": "Ζ"},
}

# Leetspeak digits and symbols, mapped to the letters they represent.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SUBSTITUTES |= {"@": "a", "$": "s", "!": "i", "|": "i"}

# These symbols are treated as punctuation at word boundaries.
ONLY_INSIDE_WORDS = "!|"

_SPACE, _DROPPED = ord(" "), 0
# The first two Unicode planes. Higher code points are ideographs and are left unchanged.
_FOLDED_CODE_POINTS = 0x20000


class TextNormaliser:
    """Normalises case, width, homoglyphs and leetspeak, and separates words with single spaces.

    ``l`` maps to ``i``, because ``1`` and ``|`` can represent either. Invisible characters and
    combining marks are dropped. Accented letters are preserved, since they distinguish words in
    many languages.
    """

    def __init__(self) -> None:
        to_latin = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }
        letters = [
            _normalise_character(chr(code), to_latin)
            for code in range(_FOLDED_CODE_POINTS)
        ]
        self._letters = np.array(letters, np.uint32)
        self._substitutes = np.zeros(128, np.uint8)
        self._substitutes[list(map(ord, SUBSTITUTES))] = list(
            map(ord, SUBSTITUTES.values())
        )

    def fold(self, texts: pa.Array) -> list[str]:
        code_points = to_code_points(texts)
        letters = self._letters.take(code_points.values, mode="clip")
        np.copyto(
            letters, code_points.values, where=code_points.values >= _FOLDED_CODE_POINTS
        )
        if not (visible := letters != _DROPPED).all():
            code_points = code_points.where(visible)
            letters = letters[visible]
        self._substitute(code_points, letters)

        is_extra_space = np.zeros(len(letters), bool)
        is_extra_space[1:] = (letters[1:] == _SPACE) & (letters[:-1] == _SPACE)
        normalised = letters[~is_extra_space].tobytes().decode("utf-32-le")
        offsets = code_points.offsets - np.searchsorted(
            np.flatnonzero(is_extra_space), code_points.offsets
        )
        return [
            normalised[start:end].strip(" ") for start, end in zip(offsets, offsets[1:])
        ]

    def _substitute(self, code_points: Ragged, letters: np.ndarray) -> None:
        """Decode runs of leetspeak adjacent to a letter, updating ``letters`` in place."""
        replacements = self._substitutes.take(code_points.values, mode="clip")
        starts, ends = find_flagged_runs(code_points, replacements > 0)
        is_letter = np.append(letters != _SPACE, False)
        after_letter = is_letter[starts - 1] & ~np.isin(starts, code_points.offsets)
        before_letter = is_letter[ends] & ~np.isin(ends, code_points.offsets)
        lengths = ends - starts
        # Words do not repeat a letter three times in a row, so treat ``$$$`` as decoration.
        first, second, third = (
            code_points.values.take(starts + i, mode="clip") for i in range(3)
        )
        is_decoration = (lengths >= 3) & (first == second) & (second == third)
        lengths[is_decoration | ~(after_letter | before_letter)] = 0
        positions = concat_ranges(starts, lengths)
        allowed_anywhere = ~np.isin(
            code_points.values[positions], list(map(ord, ONLY_INSIDE_WORDS))
        )
        positions = positions[
            allowed_anywhere | np.repeat(after_letter & before_letter, lengths)
        ]
        letters[positions] = replacements[positions]


def build_accent_table() -> dict[int, str]:
    """Build a ``str.translate`` table from accented Latin letters to normalised base letters."""
    bases = {code: unicodedata.normalize("NFD", chr(code))[0] for code in range(0x1F00)}
    return {
        code: base.replace("l", "i") for code, base in bases.items() if base.isascii()
    }


def _normalise_character(character: str, to_latin: dict[str, str]) -> int:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _DROPPED
    base = unicodedata.normalize("NFKC", to_latin.get(character, character))[0]
    letter = to_latin.get(base, base).lower()[0].replace("l", "i")
    return ord(letter) if unicodedata.category(letter)[0] in "LM" else _SPACE
