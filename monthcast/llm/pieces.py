"""Token ids of many texts at once, by way of the distinct pieces between white space."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Most pieces remembered before the memory is emptied.
MOST_PIECES = 300_000


class PieceTable:
    """Remembers the ids of pieces of text and puts together those of whole texts.

    ``encode`` gets a list of pieces that it hasn't seen and returns all their ids in
    one array, with the number of ids of each piece.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids, lengths = self.encode(pieces)
        known = len(self.place)
        self.place.update(zip(pieces, range(known, known + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def places(self, pieces: list[str]) -> np.ndarray:
        """Where each piece stands in the table; new ones are encoded first."""
        new = set(pieces).difference(self.place)
        if new:
            self._learn(list(new))
        return np.fromiter(map(self.place.__getitem__, pieces), np.int64, len(pieces))

    def joined(self, places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts whose pieces stand at ``places``, and the number of ids of each text."""
        lengths = self.lengths[places]
        before = np.concatenate([[0], np.cumsum(lengths)])
        where = np.repeat(self.starts[places] - before[:-1], lengths) + np.arange(before[-1])
        return self.ids[where], np.diff(before[np.concatenate([[0], np.cumsum(sizes)])])

    def make_room(self) -> None:
        if len(self.place) > MOST_PIECES:
            self._clear()

    def ids_of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, given as lists of pieces, and the number of ids of each text."""
        self.make_room()
        places = self.places([piece for text in texts for piece in text])
        return self.joined(places, np.fromiter(map(len, texts), np.int64, len(texts)))
