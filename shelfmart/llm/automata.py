"""Probabilistic automata that model string formats, inferred by merging prefix-tree states.

Inference uses ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of
a state merging method", 1994).
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

import numpy as np

from shelfmart.llm.arrays import Ragged

# Characters used in keys and tokens. A symbol is an index into ALPHABET, or END for end of string.
ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/_-.="
END = len(ALPHABET)
N_SYMBOLS = END + 1

_PSEUDOCOUNT = 0.05

# Number of lookahead symbols used to score a merge. With only one, a random suffix that happens
# to start with a character of the fixed prefix would be merged into the prefix.
_FIT_DEPTH = 8

# Below this row count, a vectorized step is slower than a per-row Python loop.
_MIN_VECTORIZED_ROWS = 64


class Automaton(NamedTuple):
    """Transition and log2 probability tables indexed by (state, symbol). The start state is 0."""

    next_state: np.ndarray
    log_probability: np.ndarray

    def log_likelihood(self, symbols: Ragged) -> np.ndarray:
        """Return each row's log2 probability, vectorized until only the longest rows remain."""
        values, offsets, lengths = *symbols, symbols.lengths
        states = np.zeros(len(lengths), np.int64)
        totals = np.zeros(len(lengths))
        rows, position = np.arange(len(lengths)), 0
        while len(rows := rows[lengths[rows] > position]) >= _MIN_VECTORIZED_ROWS:
            transitions = states[rows], values[offsets[rows] + position]
            totals[rows] += self.log_probability[transitions]
            states[rows] = self.next_state[transitions]
            position += 1

        next_state = self.next_state.tolist()
        log_probability = self.log_probability.tolist()
        for row in rows:
            state = int(states[row])
            total = float(totals[row])
            for symbol in values[offsets[row] + position : offsets[row + 1]].data:
                total += log_probability[state][symbol]
                state = next_state[state][symbol]
            states[row], totals[row] = state, total
        return totals + self.log_probability[states, END]


def build_bigram_automaton(counts: np.ndarray) -> Automaton:
    """Build an automaton from (state, symbol) counts, where state is the previous symbol + 1."""
    next_state = np.tile((np.arange(N_SYMBOLS) + 1) % N_SYMBOLS, (N_SYMBOLS, 1))
    return Automaton(next_state, _log_probabilities(counts + 1.0))


def bigram_indices(symbols: Ragged) -> Ragged:
    """Return each row's bigram transitions as indices into the flattened count matrix."""
    values, offsets = symbols
    next_symbols = np.insert(values, offsets[1:], END).astype(np.int64)
    states = (np.roll(next_symbols, 1) + 1) % N_SYMBOLS
    return Ragged(states * N_SYMBOLS + next_symbols, offsets + np.arange(len(offsets)))


def leave_one_out_log_likelihood(counts: np.ndarray, symbols: Ragged) -> np.ndarray:
    """Return each row's log2 probability under a bigram model fitted on all other rows.

    ``counts`` must include every row. If it has a single state, symbols are treated as independent.
    """
    bigrams = bigram_indices(symbols)
    bigrams = Ragged(bigrams.values % counts.size, bigrams.offsets)
    keys, held_out = np.unique(
        bigrams.owners * counts.size + bigrams.values, return_counts=True
    )
    _, row_state = np.unique(keys // N_SYMBOLS, return_inverse=True)
    rows, bigram = np.divmod(keys, counts.size)
    totals = (
        counts.sum(axis=1)[bigram // N_SYMBOLS]
        - np.bincount(row_state, held_out)[row_state]
    )
    probabilities = (counts.ravel()[bigram] - held_out + 1) / (totals + N_SYMBOLS)
    return np.bincount(rows, held_out * np.log2(probabilities))


def concatenate(first: Automaton, second: Automaton) -> Automaton:
    """Append ``second`` to ``first``, following the more probable transition for each symbol."""
    log_stay = first.log_probability.copy()
    log_switch = log_stay[:, [END]] + second.log_probability[0]
    log_stay[:, END] = -np.inf
    second_next = second.next_state + len(log_stay)
    return Automaton(
        np.vstack(
            [
                np.where(log_switch > log_stay, second_next[0], first.next_state),
                second_next,
            ]
        ),
        np.vstack([np.logaddexp2(log_stay, log_switch), second.log_probability]),
    )


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge statistically indistinguishable states.

    Uses red-blue state merging, visiting the most frequent candidates first. Each is merged into
    the best-scoring compatible red (retained) state, or promoted to red if there is none.
    """
    margin = math.sqrt(math.log(2 / significance) / 2)
    red = {_State(sorted(examples), 0): 0}
    while edges := [
        (s, symbol) for s in red for symbol in s.next if s.next[symbol] not in red
    ]:
        parent, symbol = max(edges, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.next[symbol]
        if compatible := [
            other for other in red if _are_states_compatible(other, state, margin)
        ]:
            parent.next[symbol] = max(
                compatible, key=lambda other: _merge_score(other, state)
            )
            _merge_states(parent.next[symbol], state)
        else:
            red[state] = len(red)

    symbols = range(N_SYMBOLS)
    counts = np.array([[state.counts[symbol] for symbol in symbols] for state in red])
    next_state = [
        [red[state.next.get(symbol, state)] for symbol in symbols] for state in red
    ]
    return Automaton(np.array(next_state), _log_probabilities(counts + _PSEUDOCOUNT))


class _State:
    """A prefix-tree node for the examples that share their first ``depth`` characters.

    Successors are built lazily, so a long example's suffix is merged as it is expanded.
    """

    def __init__(self, examples: list[str], depth: int) -> None:
        self._depth = depth
        self._branches: dict[int, list[str]] = {}
        for example in examples:
            symbol = ALPHABET.index(example[depth]) if depth < len(example) else END
            self._branches.setdefault(symbol, []).append(example)
        self.counts = Counter(
            {symbol: len(branch) for symbol, branch in self._branches.items()}
        )

    @cached_property
    def next(self) -> dict[int, "_State"]:
        return {
            symbol: _State(branch, self._depth + 1)
            for symbol, branch in self._branches.items()
            if symbol != END
        }


def _are_states_compatible(target: _State, source: _State, margin: float) -> bool:
    """Apply Hoeffding's test to the symbol frequencies of two states and all their successors."""
    pairs = [(target, source)]
    while pairs:
        a, b = pairs.pop()
        n_a, n_b = a.counts.total(), b.counts.total()
        tolerance = margin * (n_a**-0.5 + n_b**-0.5)
        if any(
            abs(a.counts[s] / n_a - b.counts[s] / n_b) > tolerance
            for s in a.counts | b.counts
        ):
            return False
        # Skip successors when the sample is too small for any difference to be significant.
        if n_b > margin**2:
            pairs += [
                (a.next[symbol], b.next[symbol])
                for symbol in b.next
                if symbol in a.next
            ]
    return True


def _merge_score(target: _State, source: _State) -> float:
    score, pairs = 0.0, [(target, source)]
    for _ in range(_FIT_DEPTH):
        for a, b in pairs:
            total = a.counts.total() + _PSEUDOCOUNT * N_SYMBOLS
            for symbol, count in b.counts.items():
                score += count * math.log((a.counts[symbol] + _PSEUDOCOUNT) / total)
        pairs = [
            (a.next.get(symbol, a), b.next[symbol])
            for a, b in pairs
            for symbol in b.next
        ]
    return score


def _merge_states(target: _State, source: _State) -> None:
    """Merge the ``source`` subtree into ``target``, merging successors to preserve determinism."""
    pairs = [(target, source)]
    while pairs:
        a, b = pairs.pop()
        a.counts.update(b.counts)
        for symbol, successor in b.next.items():
            if a.next.setdefault(symbol, successor) is not successor:
                pairs.append((a.next[symbol], successor))


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts / counts.sum(axis=1, keepdims=True))
