"""A keyed permutation over an integer range of any size, built on a Feistel network."""

import hashlib
from collections.abc import Callable
from math import isqrt

N_ROUNDS = 10


class FeistelPermutation:
    """A deterministic permutation of ``range(size)`` derived from ``key`` and ``tweak``.

    The input is split into two digits of nearly equal base, and each round adds a keyed hash of
    one digit to the other. Out-of-range results are re-encrypted until in range (cycle walking).
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        base = isqrt(size - 1) + 1
        self._bases = -(-size // base), base
        self._width = base.bit_length() // 8 + 9
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}:{size:x}".encode()
        )

    def encrypt(self, value: int) -> int:
        return self._walk(value, range(N_ROUNDS), 1)

    def decrypt(self, value: int) -> int:
        return self._walk(value, range(N_ROUNDS)[::-1], -1)

    def neighbour(
        self, value: int, step: int, is_allowed: Callable[[int], bool]
    ) -> int:
        """Return the next allowed value in ciphertext order, or the previous one if ``step`` is -1.

        The order forms a single cycle, so this permutes the allowed values. Unlike encryption, it
        has no fixed points as long as more than one value is allowed.
        """
        position = self.encrypt(value)
        while True:
            position = (position + step) % self._size
            if (candidate := self.decrypt(position)) == value or is_allowed(candidate):
                return candidate

    def _walk(self, value: int, rounds: range, sign: int) -> int:
        while True:
            digits = list(divmod(value, self._bases[1]))
            for round_index in rounds:
                side = round_index % 2
                hasher = self._keyed.copy()
                hasher.update(
                    bytes([round_index]) + digits[1 - side].to_bytes(self._width)
                )
                shift = sign * int.from_bytes(hasher.digest(self._width))
                digits[side] = (digits[side] + shift) % self._bases[side]
            value = digits[0] * self._bases[1] + digits[1]
            if value < self._size:
                return value
