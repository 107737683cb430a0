"""Keyed permutations over integer ranges of arbitrary size (Black and Rogaway, 2002)."""

import hmac
import math
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network on ``range(size)``. Each ``tweak`` gives an independent permutation."""

    key: bytes = field(repr=False)
    tweak: str
    size: int

    def shift(self, value: int, steps: int) -> int:
        """Return the value ``steps`` positions later in the permuted order, wrapping around.

        Unlike plain encryption, a one-step shift has no fixed points for any ``size`` above 1.
        """
        return self.decrypt((self.encrypt(value) + steps) % self.size)

    def encrypt(self, value: int) -> int:
        """Return the position of ``value`` in the permuted order."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self.size:
                return value

    def decrypt(self, value: int) -> int:
        """Return the value at the given position in the permuted order."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self.size:
                return value

    @property
    def _side(self) -> int:
        """The side of the network's square domain. Cycle walking keeps results below ``size``."""
        return math.isqrt(self.size - 1) + 1

    def _noise(self, round_index: int, half: int) -> int:
        message = f"{self.tweak}|{self.size}|{round_index}|{half}".encode()
        return int.from_bytes(hmac.digest(self.key, message, "sha512"))
