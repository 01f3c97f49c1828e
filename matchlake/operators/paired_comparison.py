"""Maximum likelihood estimation of Bradley-Terry strengths from pairwise outcomes.

A contestant of strength s beats one of strength t with probability s / (s + t). As a prior, each
gets one win and one loss against strength 1, which fixes the scale and keeps the strengths of
undefeated contestants finite.

Contestants are hashed into blocks. In each iteration, one task per block optimises its members'
strengths with Newton's method while holding all others fixed. This resolves the tight coupling
within a block at once, so it needs far fewer iterations than updating contestants individually.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, pmod, xxhash64, zeroifnull

from matchlake.workspace import materialize

# The Hessian for a block of this many contestants takes 2 MB.
BLOCK_SIZE = 512
TOLERANCE = 1e-10

_MAX_ITERATIONS = 1000


def strengths(
    records: DataFrame, block_size: int = BLOCK_SIZE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit the model and return each contestant's ``id``, ``meetings``, ``wins`` and ``strength``.

    ``records`` has ``id``, ``opponent``, ``wins`` and ``losses``, with a row for each pair in
    both directions.
    """
    records = materialize(records)
    estimates = records.select("id", lit(0.0).alias("level")).distinct()
    num_blocks = max(math.ceil(estimates.count() / block_size), 1)
    # Simultaneous block updates overshoot, so damp them more as the number of blocks grows.
    damping = num_blocks / (2 * num_blocks - 1)
    log_strength = col("level")

    def solve(block: pa.Table) -> pa.Table:
        return _solve_block(block, damping, tolerance)

    for _ in range(_MAX_ITERATIONS):
        solved = materialize(
            records.join(estimates.toDF("id", "own"), "id")
            .join(estimates.toDF("opponent", "other"), "opponent")
            .groupBy(pmod(xxhash64("id"), lit(num_blocks)))
            .applyInArrow(
                solve, "id long, meetings long, wins long, level double, move double"
            )
        )
        # A uniform shift affects only the prior term, so no single block can solve for it.
        shift, max_delta = solved.agg(
            zeroifnull(
                log(
                    F.sum(1 / (1 + exp(log_strength)))
                    / F.sum(1 / (1 + exp(-log_strength)))
                )
            ),
            zeroifnull(F.max(F.abs("move"))),
        ).first()
        if max(abs(shift), max_delta) < tolerance:
            return solved.select(
                "id", "meetings", "wins", exp(log_strength).alias("strength")
            )
        estimates = solved.select("id", log_strength + shift)
    raise ArithmeticError("the strengths did not converge")


def _solve_block(records: pa.Table, damping: float, tolerance: float) -> pa.Table:
    """Solve one block's log-strengths with Newton's method and scale the update by ``damping``."""
    records = records.sort_by("id")
    wins, losses, initial, opp_log_strength, opponents = (
        records[name].to_numpy()
        for name in ("wins", "losses", "own", "other", "opponent")
    )
    ids, offsets, rows = np.unique(
        records["id"].to_numpy(), return_index=True, return_inverse=True
    )
    in_block = np.isin(opponents, ids)
    columns, log_strength, opp_log_strength = (
        np.searchsorted(ids, opponents[in_block]),
        initial[offsets],
        opp_log_strength.copy(),
    )

    for _ in range(_MAX_ITERATIONS):
        opp_log_strength[in_block] = log_strength[columns]
        p_win, p_loss = (
            1 / (1 + np.exp(sign * (opp_log_strength - log_strength[rows])))
            for sign in (1, -1)
        )
        p_win_prior = 1 / (1 + np.exp(-log_strength))
        # Residuals cancel between the two sides of a pair. Exact summation keeps rounding error
        # from overwhelming the prior win and loss that set the scale.
        residuals = np.split(wins * p_loss - losses * p_win, offsets[1:])
        gradient = list(map(math.fsum, residuals)) + (1 - 2 * p_win_prior)
        weights = (wins + losses) * p_win * p_loss
        neg_hessian = np.diag(
            np.bincount(rows, weights) + 2 * p_win_prior * (1 - p_win_prior)
        )
        neg_hessian[rows[in_block], columns] -= weights[in_block]
        step = np.linalg.solve(neg_hessian, gradient)
        step_norm = np.abs(step).max()
        log_strength += step / max(1, 2 * step_norm)
        if step_norm < tolerance:
            break
    delta = log_strength - initial[offsets]
    totals = {"meetings": wins + losses, "wins": wins}
    totals = {name: np.add.reduceat(values, offsets) for name, values in totals.items()}
    return pa.table(
        {
            "id": ids,
            **totals,
            "level": initial[offsets] + damping * delta,
            "move": delta,
        }
    )
