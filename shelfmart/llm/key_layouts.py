"""Generate synthetic API keys in published layouts, as labelled examples for format inference.

A format can only be learned from a corpus if its keys are assigned to a keyword often enough.
These examples let a scan also detect a common service's key that appears only once.
"""

import random
import string
from typing import NamedTuple


class RandomSegment(NamedTuple):
    """A segment of ``length`` characters drawn at random from ``alphabet``."""

    alphabet: str
    length: int


# A sequence of literal and random segments, starting with a literal prefix.
Layout = tuple[str | RandomSegment, ...]

_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "-_"

# Documented formats of widely used access keys whose prefixes do not occur in ordinary words.
KEY_LAYOUTS: dict[str, Layout] = {
    "github_personal": ("ghp_", RandomSegment(_BASE62, 36)),
    "github_oauth": ("gho_", RandomSegment(_BASE62, 36)),
    "gitlab_personal": ("glpat-", RandomSegment(_BASE64, 20)),
    "google_api": ("AIzaSy", RandomSegment(_BASE64, 33)),
    "hugging_face": ("hf_", RandomSegment(string.ascii_letters, 34)),
    "npm": ("npm_", RandomSegment(_BASE62, 36)),
    "slack_bot": (
        *("xoxb-", RandomSegment(string.digits, 13)),
        *("-", RandomSegment(string.digits, 13)),
        *("-", RandomSegment(_BASE62, 24)),
    ),
    "stripe_live": ("sk_live_", RandomSegment(_BASE62, 24)),
}


def generate_synthetic_keys(layout: Layout, count: int, seed: int = 0) -> list[str]:
    """Generate random keys for a layout, deterministic per seed. These are not real credentials."""
    rng = random.Random(seed)

    def render_part(part: str | RandomSegment) -> str:
        return (
            part
            if isinstance(part, str)
            else "".join(rng.choices(part.alphabet, k=part.length))
        )

    return ["".join(map(render_part, layout)) for _ in range(count)]
