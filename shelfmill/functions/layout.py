"""Partitioning helpers that limit how much of a table an incremental load touches."""

# A block spans about 1 / 2 ** 6 of the key range below it, with a minimum of 2 ** 13 keys.
_MIN_WIDTH_BITS = 13
_SHARE_BITS = 6
_HASHED_BLOCKS = 64

DAYS_PER_BLOCK = 32
_DAY_BLOCKS = 4096


def key_block(key: str) -> str:
    """Return the lower bound of the range partition (block) containing ``key``.

    Order numbers increase over time, so a nightly load touches only a few blocks, whereas hash
    partitioning would touch them all. Block width grows with the key: each block holds roughly 1%
    of the table at any size, and there are at most 6,000. Non-numeric keys are hashed.
    """
    numeric_key = f"try_cast({key} AS bigint)"
    bits = f"greatest(int(log2(abs(double({numeric_key})))) - {_SHARE_BITS}, {_MIN_WIDTH_BITS})"
    lower_bound = f"shiftleft(shiftright({numeric_key}, {bits}), {bits})"
    return f"coalesce({lower_bound}, pmod(xxhash64({key}), {_HASHED_BLOCKS}))"


def day_block(day_number: str) -> str:
    """Map a day number to a block of about one month. Block ids wrap after about 350 years."""
    return f"int(pmod(floor({day_number} / {DAYS_PER_BLOCK}), {_DAY_BLOCKS}))"


def day_blocks_around(block: int, days: int) -> list[int]:
    """Return the blocks containing any day within ``days`` days of ``block``."""
    radius = -(-days // DAYS_PER_BLOCK)
    return [(block + offset) % _DAY_BLOCKS for offset in range(-radius, radius + 1)]
