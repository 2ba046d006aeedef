"""Accelerated solver for iterative proportional fitting (IPF).

Standard IPF converges slowly when two markets share only a few bookings. Because it minimizes a convex loss, a
quasi-Newton method (L-BFGS) can take over once the steps are small, using a backtracking line search on that loss.

Each market's indexes are only determined up to a scale factor, which depends on the optimization path. For small
IPF steps, the mean log index plus half the loss is invariant up to second-order terms in the step size. Restoring
that invariant at the end recovers the scale that standard IPF would have converged to.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy

# Convergence thresholds on the relative index change of an IPF step and a full L-BFGS step. Both must be met.
TOLERANCE, STEP_TOLERANCE = 1e-11, 1e-9
MAX_PASSES = 10_000
_ACCELERATE_BELOW = 1e-3
_HISTORY_SIZE = 30
_MAX_STEP_SIZE = 1.0
_LOSS_TOLERANCE = 1e-13


class PassResult(NamedTuple):
    """Per-airline results of one IPF pass, evaluated at the given log ``indexes``.

    ``change`` is the IPF step, ``loss`` is the negative fare-weighted mean log of the airline's fitted fares,
    and ``market`` is the lowest market ID among the airlines that share a route with it.
    """

    indexes: numpy.ndarray
    change: numpy.ndarray
    loss: numpy.ndarray
    market: numpy.ndarray


class PriceIndexSolver:
    """Iterate ``run_pass(log_indexes, markets)`` until the indexes converge. ``fare_sums`` are per-airline totals."""

    def __init__(
        self,
        run_pass: Callable[[numpy.ndarray, numpy.ndarray], PassResult],
        fare_sums: numpy.ndarray,
    ):
        self._one_pass = run_pass
        self._weights = fare_sums / fare_sums.sum()
        self._markets = numpy.arange(len(fare_sums))
        self._knows_markets = False
        self.passes = 0

    def limit(self) -> numpy.ndarray:
        """Return the indexes that standard IPF converges to when all are initialized to 1."""
        start = self._at(numpy.zeros(len(self._weights)))
        previous_mean_sq = mean_sq = self._market_mean(start.change**2)
        while not self._knows_markets or mean_sq.max() > _ACCELERATE_BELOW**2:
            previous = start
            start = self._at(start.indexes + start.change)
            previous_mean_sq = self._market_mean(previous.change**2)
            mean_sq = self._market_mean(start.change**2)
        end = self._descend(start)
        # Estimate the drift the remaining IPF steps would have added at the current convergence rate.
        rate = numpy.sqrt(
            mean_sq / numpy.maximum(previous_mean_sq, mean_sq + TOLERANCE**2)
        )
        drift = mean_sq / (4 * (1 + rate))
        shift = (
            self._market_mean(start.indexes - end.indexes + (start.loss - end.loss) / 2)
            + drift
        )
        return numpy.exp(end.indexes + shift)

    def _descend(self, current: PassResult) -> PassResult:
        history = deque(maxlen=_HISTORY_SIZE)
        while True:
            step = self._quasi_newton_step(current, history)
            if (
                numpy.abs(current.change).max() < TOLERANCE
                and numpy.abs(step).max() < STEP_TOLERANCE
            ):
                return current
            step *= _MAX_STEP_SIZE / max(numpy.abs(step).max(), _MAX_STEP_SIZE)
            while (
                self._weights
                @ ((trial := self._at(current.indexes + step)).loss - current.loss)
                > _LOSS_TOLERANCE
            ):
                step /= 4
            gradient_diff = self._slope(trial) - self._slope(current)
            if step @ gradient_diff > 0:
                history.append((step, gradient_diff))
            else:
                history.clear()
            current = trial

    def _quasi_newton_step(self, current: PassResult, history: deque) -> numpy.ndarray:
        """Run the L-BFGS two-loop recursion, scaled to approximate an IPF step where curvature is unknown."""
        direction, alphas = -self._slope(current), []
        for step, gradient_diff in reversed(history):
            alphas.append(step @ direction / (step @ gradient_diff))
            direction -= alphas[-1] * gradient_diff
        direction /= self._weights
        for step, gradient_diff in history:
            direction += (
                alphas.pop() - gradient_diff @ direction / (step @ gradient_diff)
            ) * step
        return direction

    def _slope(self, result: PassResult) -> numpy.ndarray:
        return self._weights * numpy.expm1(-result.change)

    def _at(self, indexes: numpy.ndarray) -> PassResult:
        if self.passes == MAX_PASSES:
            raise ArithmeticError(
                f"the price indexes still change after {MAX_PASSES:,} passes"
            )
        self.passes += 1
        result = self._one_pass(indexes, self._markets)
        self._knows_markets = numpy.array_equal(result.market, self._markets)
        market_ids = result.market.copy()
        numpy.minimum.at(market_ids, self._markets, result.market)
        while not numpy.array_equal(market_ids, market_ids[market_ids]):
            market_ids = market_ids[market_ids]
        self._markets = market_ids
        return result

    def _market_mean(self, values: numpy.ndarray) -> numpy.ndarray:
        weighted_sums, weight_totals = (
            numpy.bincount(self._markets, terms)
            for terms in (self._weights * values, self._weights)
        )
        return weighted_sums[self._markets] / weight_totals[self._markets]
