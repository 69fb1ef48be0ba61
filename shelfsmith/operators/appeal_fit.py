"""In-memory fitting of appeal scores for product groups that fit in one task. Mirrors the distributed update."""

import numpy as np
import pyarrow as pa

# Pseudo-count that shrinks the appeal of products with few observations towards 1.
APPEAL_PRIOR = 2.0


def fit_appeal_scores(
    choice_counts: pa.Table, tolerance: float, max_steps: int
) -> pa.Table:
    """Return each product's fitted ``appeal`` and its relative ``change`` in the last iteration.

    ``choice_counts`` must contain all rows of each product group it includes.
    """
    product_ids = choice_counts["product_id"].to_numpy()
    products, first_idx, product_idx = np.unique(
        product_ids, return_index=True, return_inverse=True
    )
    group_idx = np.unique(
        choice_counts["rivals"].to_numpy()[first_idx], return_inverse=True
    )[1]
    choice_set_idx = (
        choice_counts["type_tag"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    wins = choice_counts["won"].to_numpy()
    trials = choice_counts["entered"].to_numpy()

    appeal = np.ones(len(products))
    change = np.full(len(products), np.inf)
    for _ in range(max_steps):
        # Check convergence per group, so a group's result does not depend on the others in the same task.
        is_active = np.bincount(group_idx, change > tolerance)[group_idx] > 0
        if not is_active.any():
            break
        choice_set_appeal = np.bincount(choice_set_idx, appeal[product_idx])[
            choice_set_idx
        ]
        weighted_wins = np.bincount(
            product_idx, wins * (1 - appeal[product_idx] / choice_set_appeal)
        )
        weighted_losses = np.bincount(product_idx, (trials - wins) / choice_set_appeal)
        damped = np.cbrt(
            appeal
            * ((weighted_wins + APPEAL_PRIOR) / (weighted_losses + APPEAL_PRIOR)) ** 2
        )
        normalized = (
            damped
            / (np.bincount(group_idx, damped) / np.bincount(group_idx))[group_idx]
        )
        change[is_active] = np.abs(np.log(normalized / appeal))[is_active]
        appeal[is_active] = normalized[is_active]
    return pa.table({"product_id": products, "appeal": appeal, "change": change})
