"""Minimising many small functions in lock-step by Newton's method."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Parts of a step that are tried together, and the longest step in any direction, relative to how far out it starts.
PARTS = np.array([1.0, 5.0, 0.2, 0.02])
LONGEST = 1.0
#: How far apart each number is moved to know slope and curvature, and how close two searches count as one.
H, NEAR = 1e-4, 0.05


@dataclass
class End:
    """Where a search ended: its best point, the value there and whether that is a minimum."""

    x: np.ndarray
    value: float
    converged: bool


class Searches:
    """Searches over equally many numbers: their best points, with value, slope and curvature there."""

    def __init__(self, starts: np.ndarray, owners: np.ndarray):
        n, k = starts.shape
        self.owners = owners
        self.x, self.value, self.slope, self.curve = starts, np.full(n, np.inf), np.zeros((n, k)), np.zeros((n, k, k))
        self.reach = np.ones(n)  # how much of a full step to try
        self.quiet = np.zeros(n, dtype=int)
        self.converged, self.open = np.zeros(n, dtype=bool), np.ones(n, dtype=bool)
        self.pairs = np.triu_indices(k, 1)
        unit = H * np.eye(k)
        #: Where a function is read around a point to know its slope and curvature there.
        self.stencil = np.concatenate([np.zeros((1, k)), unit, -unit, unit[self.pairs[0]] + unit[self.pairs[1]]])

    def arrive(self, at: np.ndarray, x: np.ndarray, values: np.ndarray) -> None:
        """Take ``x`` as the best points of the searches ``at``, given the values of their stencils."""
        k, (i, j) = x.shape[1], self.pairs
        value, up, down, both = np.split(values, [1, k + 1, 2 * k + 1], axis=1)
        curve = np.empty((len(at), k, k))
        with np.errstate(invalid="ignore"):
            slope = (up - down) / (2 * H)
            curve[:, range(k), range(k)] = (up + down - 2 * value) / H**2
            curve[:, i, j] = curve[:, j, i] = (both - up[:, i] - up[:, j] + value) / H**2
            value = value[:, 0]
            self.quiet[at] = np.where(self.value[at] - value <= 1e-10 * (1 + np.abs(value)), self.quiet[at] + 1, 0)
        self.x[at], self.value[at], self.slope[at], self.curve[at], self.reach[at] = x, value, slope, curve, 1.0
        # Beyond the function's domain there is no slope to follow.
        sound = np.isfinite(value) & np.all(np.isfinite(slope), axis=1) & np.all(np.isfinite(curve), axis=(1, 2))
        done = sound & ((self.quiet[at] > 1) | (np.max(np.abs(slope), axis=1, initial=0.0) < 1e-7))
        self.converged[at], self.open[at] = done, sound & ~done

    def trials(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Points along the next step of each search, and how much the value should fall at each at least."""
        slope = self.slope[at]
        bends, axes = np.linalg.eigh(self.curve[at])
        # Where the function bends down, the step leads away from the maximum.
        bends = np.maximum(np.abs(bends), 1e-6)
        step = -np.einsum("nij,nj->ni", axes, np.einsum("nji,nj->ni", axes, slope) / bends)
        step *= (self.reach[at] * np.minimum(1.0, LONGEST / np.max(np.abs(step) / (1.0 + np.abs(self.x[at])), axis=1)))[:, None]
        return self.x[at, None] + PARTS[:, None] * step[:, None], 1e-4 * PARTS * np.sum(slope * step, axis=1)[:, None]

    def give_up(self, at: np.ndarray) -> None:
        """No point of the step is better: try a much shorter one, or end if that was it."""
        ended = at[self.reach[at] < 1]
        self.converged[ended], self.open[ended] = True, False
        self.reach[at] = 1e-3

    def meet(self) -> None:
        """Where searches of one function have come together, only the lowest goes on."""
        place = self.x / np.sqrt(1.0 + self.x**2)
        for shift in range(1, np.max(np.bincount(self.owners))):
            first = np.flatnonzero(self.owners[shift:] == self.owners[:-shift])
            first = first[np.max(np.abs(place[first] - place[first + shift]), axis=1, initial=0.0) < NEAR]
            self.open[np.where(self.value[first] > self.value[first + shift], first, first + shift)] = False


def minimise(evaluate, starts: list, maxiter: int = 200, owners: list | None = None) -> list[End]:
    """Search from every start; ``evaluate`` takes a list of (number of the start, points) and returns their values.

    All open searches over equally many numbers advance together, so that each call
    of ``evaluate`` can score the points of all of them in one pass.  ``owners`` numbers
    the function of each start, those of one function in a row: of its searches that
    meet, one goes on, and the others end without a minimum.
    """
    owners = np.arange(len(starts)) if owners is None else np.array(owners)
    ends: dict[int, End] = {}
    for k in sorted({len(start) for start in starts}):
        numbers = np.array([i for i, start in enumerate(starts) if len(start) == k])
        searches = Searches(np.array([starts[i] for i in numbers], dtype=float).reshape(len(numbers), k), owners[numbers])

        def values(at: np.ndarray, points: np.ndarray) -> np.ndarray:
            return np.array(evaluate(list(zip(numbers[at].tolist(), points))))

        at = np.arange(len(numbers))
        searches.arrive(at, searches.x.copy(), values(at, searches.x[:, None] + searches.stencil))
        for _ in range(maxiter):
            searches.meet()
            at = np.flatnonzero(searches.open)
            if not len(at):
                break
            points, drops = searches.trials(at)
            found = values(at, points)
            enough = found <= searches.value[at, None] + drops
            better = enough.any(axis=1)
            searches.give_up(at[~better])
            if better.any():
                x = points[better, np.argmin(np.where(enough, found, np.inf), axis=1)[better]]
                searches.arrive(at[better], x, values(at[better], x[:, None] + searches.stencil))
        ends.update(zip(numbers.tolist(), map(End, searches.x, searches.value.tolist(), searches.converged.tolist())))
    return [ends[i] for i in range(len(starts))]
