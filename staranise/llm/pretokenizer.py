r"""Regex-free pre-tokenization for byte-level BPE.

Texts are split into pieces (pre-tokens) equivalent to the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so a vectorized prefix scan computes the state at every position in a block.
Piece boundaries are then determined from the previous, current and next states.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staranise.llm.blocks import BLOCK_BYTES, byte_slices

# EDGE marks a boundary between texts. Letters used in contractions have their own character classes.
Kind = IntEnum(
    "Kind", "EDGE SPACE WHITE NUMBER OTHER APOSTROPHE LETTER S_T_M_D R_V L E", start=0
)

# QUOTE is an apostrophe that starts a piece, WANTS_E and WANTS_L follow it, and CONTRACTED ends a contraction.
State = IntEnum(
    "State",
    "EDGE SPACE WHITE NUMBER OTHER LETTER QUOTE WANTS_E WANTS_L CONTRACTED",
    start=0,
)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def split_pieces(
    data: np.ndarray, offsets: np.ndarray, window: int = 2 * BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield pieces in order, processing about ``window`` bytes at a time regardless of text length."""
    start, size = 0, window
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        piece_offsets = start + piece_starts(
            data[start:end], np.clip(offsets, start, end) - start
        )
        # A window's last boundary may depend on later bytes, so resume from the second-to-last boundary.
        bounds = (
            np.append(piece_offsets, end) if end == len(data) else piece_offsets[:-1]
        )
        if len(bounds) > 1:
            yield byte_slices(data, bounds)
            start, size = bounds[-1], window
        else:
            size *= 2


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each piece in ``data``, which holds UTF-8 texts delimited by ``offsets``."""
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    text_bounds = np.searchsorted(char_offsets, offsets)
    states = _scan(
        np.insert(_code_point_kinds().take(code_points), text_bounds, Kind.EDGE)
    ).astype(np.uint16)
    is_start = np.zeros(len(states), bool)
    is_start[1:-1] = _start_table().take(
        (states[:-2] * len(State) + states[1:-1]) * len(State) + states[2:]
    )
    return char_offsets[
        np.flatnonzero(np.delete(is_start, text_bounds + np.arange(len(text_bounds))))
    ]


def _next_state(state: State, kind: Kind) -> State:
    if kind == Kind.APOSTROPHE:
        return (
            State.OTHER
            if state in (State.SPACE, State.OTHER, State.QUOTE)
            else State.QUOTE
        )
    if kind < Kind.APOSTROPHE:
        return State[kind.name]
    contraction_transitions = {
        (State.QUOTE, Kind.S_T_M_D): State.CONTRACTED,
        (State.QUOTE, Kind.R_V): State.WANTS_E,
        (State.QUOTE, Kind.L): State.WANTS_L,
        (State.WANTS_E, Kind.E): State.CONTRACTED,
        (State.WANTS_L, Kind.L): State.CONTRACTED,
    }
    return contraction_transitions.get((state, kind), State.LETTER)


def _starts_piece(prev_state: State, state: State, next_state: State) -> bool:
    whitespace = (State.SPACE, State.WHITE)
    if state in whitespace:
        # Split off the last character of a whitespace run if text follows. A plain space then prefixes that text.
        return prev_state not in whitespace or next_state not in (
            *whitespace,
            State.EDGE,
        )
    if prev_state == State.SPACE or state == State.CONTRACTED:
        return False
    if state in (State.WANTS_E, State.WANTS_L):
        return next_state != State.CONTRACTED
    continues_from = {
        State.LETTER: (State.LETTER, State.WANTS_E, State.WANTS_L),
        State.NUMBER: (State.NUMBER,),
        State.OTHER: (State.OTHER, State.QUOTE),
    }
    return prev_state not in continues_from.get(state, ())


def _scan(kinds: np.ndarray) -> np.ndarray:
    """Compute the state after each position by composing transition functions over spans that double in length.

    A position is resolved once its function is constant, since earlier text can no longer affect it. The first
    position is an EDGE, whose function is always constant.
    """
    functions, composition_table = _transition_monoid()
    is_non_constant = (functions != functions[:, :1]).any(axis=1)
    function_ids = kinds.copy()
    function_ids[1:] = composition_table.take(
        kinds[:-1].astype(np.uint16) * len(functions) + kinds[1:]
    )
    pending = np.flatnonzero(is_non_constant.take(function_ids))
    stride = 2
    while len(pending):
        function_ids[pending] = composition_table[
            function_ids[pending - stride], function_ids[pending]
        ]
        pending = pending[is_non_constant[function_ids[pending]]]
        stride = 2 * stride
    return functions[:, State.EDGE].take(function_ids)


@cache
def _transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Return all reachable transition functions, per-class functions first, and their composition table.

    Table entry ``[i, j]`` is the index of the function that applies ``i`` and then ``j``.
    """
    generators = [tuple(_next_state(state, kind) for state in State) for kind in Kind]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(generators)
    for function in functions:
        functions += sorted(
            {compose(function, generator) for generator in generators} - set(functions)
        )
    composition_table = [
        [functions.index(compose(first, second)) for second in functions]
        for first in functions
    ]
    return np.array(functions, np.uint8), np.array(composition_table, np.uint8)


@cache
def _start_table() -> np.ndarray:
    return np.array([_starts_piece(*states) for states in product(State, repeat=3)])


@cache
def _code_point_kinds() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which, like tokenizers', are newer than Python's."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = byte_slices(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast(pa.string())
    kinds = np.full(0x110000, Kind.OTHER, np.uint8)
    kinds[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = Kind.LETTER
    kinds[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = Kind.NUMBER
    kinds[_WHITE_SPACE] = Kind.WHITE
    overrides = {
        " ": Kind.SPACE,
        "'": Kind.APOSTROPHE,
        "stmd": Kind.S_T_M_D,
        "rv": Kind.R_V,
        "l": Kind.L,
        "e": Kind.E,
    }
    for members, kind in overrides.items():
        kinds[list(members.encode())] = kind
    return kinds
