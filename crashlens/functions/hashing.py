"""Deterministic per-row randomness that is stable across row reordering and task retries."""

from __future__ import annotations

from crashlens.functions.literals import literal

DEFAULT_SEED = 42


def seeded_row_hash(key: str, seed: int, salt: str) -> str:
    """Hash each key to a uniform bigint. Different seeds or salts give independent values.

    The hash is one-to-one for a single bigint key, so distinct keys never collide.
    """
    return f"xxhash64({literal(salt)}, {seed}L, {key})"
