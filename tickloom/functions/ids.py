"""Time-ordered, Snowflake-style 64-bit IDs.

From most to least significant, an ID has 41 bits of milliseconds since 2024-01-01 UTC, a 5-bit datacenter
ID, a 5-bit machine ID and a 12-bit sequence number. The milliseconds and sequence together form the
ID's *slot*. A producer increments its slot, so sequence overflow carries into the next millisecond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftleft, shiftright, try_multiply

from tickloom.functions.clock import MILLISECOND, period_index

# ID layout: the custom epoch in Unix milliseconds and the bit width of each field.
ID_EPOCH_MS = 1_704_067_200_000
TIME_BITS = 41
DATACENTER_BITS = 5
MACHINE_BITS = 5
SEQUENCE_BITS = 12

SLOT_COUNT = 2 ** (TIME_BITS + SEQUENCE_BITS)

_DATACENTER_SHIFT = MACHINE_BITS + SEQUENCE_BITS
_TIME_SHIFT = DATACENTER_BITS + _DATACENTER_SHIFT


def _extract_bits(col: Column | str, bit_offset: int, width: int) -> Column:
    return shiftright(col, bit_offset).bitwiseAND(2**width - 1).cast("int")


def id_unix_ms(id_col: Column | str) -> Column:
    """Extract an ID's timestamp in Unix milliseconds."""
    return shiftright(id_col, _TIME_SHIFT) + ID_EPOCH_MS


def id_datacenter(id_col: Column | str) -> Column:
    """Extract the datacenter field from an ID."""
    return _extract_bits(id_col, _DATACENTER_SHIFT, DATACENTER_BITS)


def id_machine(id_col: Column | str) -> Column:
    """Extract the machine field from an ID."""
    return _extract_bits(id_col, SEQUENCE_BITS, MACHINE_BITS)


def id_sequence(id_or_slot: Column | str) -> Column:
    """Extract the per-millisecond sequence number from an ID or slot."""
    return _extract_bits(id_or_slot, 0, SEQUENCE_BITS)


def id_slot(id_col: Column | str) -> Column:
    """Extract the slot (timestamp and sequence bits) from an ID."""
    return shiftleft(shiftright(id_col, _TIME_SHIFT), SEQUENCE_BITS) + id_sequence(
        id_col
    )


def first_slot(timestamp: Column | str) -> Column:
    """Return the first slot of the millisecond containing `timestamp`; valid only in [0, SLOT_COUNT)."""
    return try_multiply(
        period_index(timestamp, MILLISECOND) - ID_EPOCH_MS, lit(2**SEQUENCE_BITS)
    )


def pack_id(slot: Column, datacenter_id: Column, machine_id: Column) -> Column:
    """Pack a slot and producer fields into an ID. A slot beyond the time range overflows instead of wrapping."""
    producer_bits = shiftleft(datacenter_id, _DATACENTER_SHIFT) + shiftleft(
        machine_id, SEQUENCE_BITS
    )
    return (
        shiftright(slot, SEQUENCE_BITS) * 2**_TIME_SHIFT
        + producer_bits
        + id_sequence(slot)
    )
