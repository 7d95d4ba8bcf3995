"""Probabilistic automata for string formats, inferred by merging prefix-tree states (ALERGIA).

See Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging method"
(1994).
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np

# Transitions are keyed by character class, while emissions are counted per character. This learns
# fixed prefixes exactly without creating a separate branch for every random substring.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    *"+/_.=-",
)
ALPHABET = "".join(_CHAR_CLASSES).encode()
_BYTE_TO_CHAR_CLASS = [
    next(
        (
            char_class
            for char_class, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
]
_END_SYMBOL = 256
# One vectorized NumPy step costs about as much as this many pure Python steps.
_MIN_VECTORIZED_SLICES = 32
_BYTES_PER_WALK = 2**16


@dataclass(frozen=True)
class Automaton:
    """A transition table with per-state log2 probabilities for each byte and the end symbol.

    State 0 is the initial state. The last state is a sink for transitions not seen in training.
    """

    moves: np.ndarray
    log_chances: np.ndarray

    def log_likelihoods(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log2 likelihood of each slice of ``data``.

        Steps are vectorized across slices. The few longest slices, such as embedded files, are
        finished individually, which sums the same terms in the same order.
        """
        by_length = np.argsort(ends - starts)
        starts, lengths = starts[by_length], (ends - starts)[by_length]
        states = np.zeros(len(starts), np.int64)
        totals = np.zeros(len(starts))
        n_steps = lengths[:-_MIN_VECTORIZED_SLICES].max(initial=0)
        n_finished = np.searchsorted(lengths, np.arange(n_steps), side="right")
        for step, first_active in enumerate(n_finished):
            flat_indices = (
                states[first_active:] * (_END_SYMBOL + 1)
                + data[starts[first_active:] + step]
            )
            totals[first_active:] += self.log_chances.take(flat_indices)
            states[first_active:] = self.moves.take(flat_indices)
        for i in np.flatnonzero(lengths > n_steps):
            remaining = data[starts[i] + n_steps : starts[i] + lengths[i]]
            states[i], totals[i] = self._walk(int(states[i]), totals[i], remaining)
        likelihoods = np.empty(len(starts))
        likelihoods[by_length] = totals + self.log_chances[states, _END_SYMBOL]
        return likelihoods

    def _walk(self, state: int, total: float, data: np.ndarray) -> tuple[int, float]:
        """Consume ``data`` from ``state``; return the final state and updated log2 likelihood."""
        transitions = memoryview(self.moves)
        for start in range(0, len(data), _BYTES_PER_WALK):
            chunk = data[start : start + _BYTES_PER_WALK]
            path = accumulate(
                chunk.tobytes(),
                lambda current, byte: transitions[current, byte],
                initial=state,
            )
            *visited, state = path
            total = np.append(total, self.log_chances[visited, chunk]).cumsum()[-1]
        return state, total


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    outcomes: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[bytes], significance: float = 0.001
) -> Automaton:
    """Infer an automaton from example strings. A smaller ``significance`` merges more states.

    Frontier states are processed most visited first. Each is merged into the most similar
    compatible red (retained) state, or promoted to red. The result is independent of input order.
    """
    root = _build_prefix_tree(sorted(examples))
    confidence = math.sqrt(math.log(2 / significance) / 2)
    red_states = {root: 0}
    while frontier := [
        (parent, char_class, child)
        for parent in red_states
        for char_class, child in parent.children.items()
        if child not in red_states
    ]:
        parent, char_class, state = max(
            frontier, key=lambda transition: transition[2].visits
        )
        candidates = sorted(
            red_states, key=lambda other: -_log_likelihood(other, state)
        )
        match = next(
            (s for s in candidates if _are_compatible(s, state, confidence)), None
        )
        if match is None:
            red_states[state] = len(red_states)
        else:
            parent.children[char_class] = match
            _merge_states(state, match)
    return _build_automaton(red_states)


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for byte in example:
            state.visits += 1
            state.outcomes[byte] += 1
            if (char_class := _BYTE_TO_CHAR_CLASS[byte]) not in state.children:
                state.children[char_class] = _State()
            state = state.children[char_class]
        state.visits += 1
        state.outcomes[_END_SYMBOL] += 1
    return root


def _smoothed_probability(state: _State, outcome: int) -> float:
    """Estimate an outcome's probability, smoothed by one pseudocount spread over the alphabet."""
    return (state.outcomes[outcome] + 1 / (len(ALPHABET) + 1)) / (state.visits + 1)


def _log_likelihood(red_state: _State, state: _State) -> float:
    return sum(
        n * math.log(_smoothed_probability(red_state, outcome))
        for outcome, n in state.outcomes.items()
    )


def _are_compatible(red_state: _State, state: _State, confidence: float) -> bool:
    """Check that outcome frequencies agree within the Hoeffding bound, including in descendants."""
    pairs = [(red_state, state)]
    while pairs:
        a, b = pairs.pop()
        bound = confidence * (a.visits**-0.5 + b.visits**-0.5)
        if bound >= 1:
            continue
        outcomes = a.outcomes.keys() | b.outcomes.keys()
        if any(
            abs(a.outcomes[o] / a.visits - b.outcomes[o] / b.visits) > bound
            for o in outcomes
        ):
            return False
        pairs += [(a.children[c], b.children[c]) for c in b.children if c in a.children]
    return True


def _merge_states(state: _State, red_state: _State) -> None:
    pairs = [(red_state, state)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        target.outcomes.update(source.outcomes)
        for char_class, child in source.children.items():
            if char_class in target.children:
                pairs.append((target.children[char_class], child))
            else:
                target.children[char_class] = child


def _build_automaton(state_ids: dict[_State, int]) -> Automaton:
    transitions = np.full((len(state_ids) + 1, _END_SYMBOL + 1), len(state_ids))
    for state, state_id in state_ids.items():
        for char_class, child in state.children.items():
            transitions[
                state_id, np.flatnonzero(np.equal(_BYTE_TO_CHAR_CLASS, char_class))
            ] = state_ids[child]
    probs = [
        [_smoothed_probability(state, o) for o in range(_END_SYMBOL + 1)]
        for state in (*state_ids, _State())
    ]
    return Automaton(transitions, np.log2(probs))
