"""Hilbert curve indexing. Points with nearby indices are geographically close."""

from __future__ import annotations

from itertools import product

from catchment.functions.sql import nested_literal

# The grid has 2 ** 24 cells per axis, each about two metres wide, and is encoded 4 bits at a time.
_BITS, _STEP = 24, 4


def _curve_transition(orientation: int, x: int, y: int) -> int:
    """Pack a cell's index in its block and its curve orientation as ``4 * index + orientation``."""
    swapped, flipped, index = orientation & 1, orientation >> 1, 0
    for bit in reversed(range(_STEP)):
        x_bit, y_bit = (
            (coord >> bit & 1) ^ flipped for coord in ((y, x) if swapped else (x, y))
        )
        index = 4 * index + (3 * x_bit ^ y_bit)
        if not y_bit:
            swapped, flipped = swapped ^ 1, flipped ^ x_bit
    return 4 * index + 2 * flipped + swapped


def curve_position(lon: str = "lon", lat: str = "lat") -> str:
    """Return a point's Hilbert index. Coordinates outside the grid are clamped to its edge."""
    block_size = 1 << _STEP
    max_coord = (1 << _BITS) - 1
    transitions = nested_literal(
        [
            _curve_transition(*cell)
            for cell in product(range(4), *[range(block_size)] * 2)
        ],
        "array<int>",
    )
    x, y = (
        f"bigint(greatest(0, least({max_coord}, (({degrees}) + 180) / 360 * {max_coord})))"
        for degrees in (lon, lat)
    )
    cell = f"(shiftright({x}, bits) & {block_size - 1}) * {block_size} + (shiftright({y}, bits) & {block_size - 1})"
    lookup_index = f"int((so_far & 3) * {block_size * block_size} + {cell})"
    next_state = f"(so_far - (so_far & 3)) * {block_size * block_size} + {transitions}[{lookup_index}]"
    shifts = f"sequence({_BITS - _STEP}, 0, -{_STEP})"
    return f"shiftright(aggregate({shifts}, 0L, (so_far, bits) -> {next_state}), 2)"
