"""The sequential step of greedy selection, which picks the next products for a single run.

Score multipliers are powers of e and depend only on classes. A candidate's log score is therefore its log
profit minus a per-class integer penalty, the ``pressure`` accumulated from earlier picks. Scores cannot
overflow, and each step only examines the best remaining products of each class.
"""

import math
from collections import defaultdict

import pyarrow as pa

# Scores within this relative tolerance of the best are tied. Ties are broken by lowest product id.
TIE_TOLERANCE = 1e-9

PICKS_SCHEMA = pa.schema(
    [
        ("store_id", pa.int64()),
        ("product_id", pa.int64()),
        ("div_group", pa.string()),
        ("class_key", pa.string()),
        ("pick_rank", pa.int32()),
        ("log_score", pa.float64()),
    ]
)

# A class's products as (log profit, ids) tiers, sorted so the best tier and its lowest id come last.
ProfitTiers = list[tuple[float, list[int]]]


def pick_next(candidates: pa.Table, signs: pa.Table, limit: int) -> pa.Table:
    """Select up to ``limit`` more products for a run that has already selected ``picked`` products."""
    if not candidates.num_rows:
        return PICKS_SCHEMA.empty_table()
    run = candidates.slice(0, 1).to_pylist()[0]
    pressure = dict(_rows(candidates, "class_key", "pressure"))
    sign_lookup = dict(
        zip(
            _rows(signs, "class_key", "price_class"),
            signs["elasticity_sign"].to_pylist(),
        )
    )
    tiers_by_class = _build_class_tiers(candidates)

    picks = []
    for rank in range(run["picked"] + 1, min(run["slots"], run["picked"] + limit) + 1):
        if not tiers_by_class:
            break
        product_id, picked_class, log_profit = _pop_best_candidate(
            tiers_by_class, pressure
        )
        pick = (
            run["store_id"],
            product_id,
            run["div_group"],
            picked_class,
            rank,
            log_profit - pressure[picked_class],
        )
        picks.append(dict(zip(PICKS_SCHEMA.names, pick)))
        for class_key in tiers_by_class:
            pressure[class_key] += sign_lookup.get((class_key, picked_class), 0)
    return pa.Table.from_pylist(picks, PICKS_SCHEMA)


def _rows(table: pa.Table, *columns: str) -> zip:
    return zip(*(table[column].to_pylist() for column in columns))


def _build_class_tiers(candidates: pa.Table) -> dict[str, ProfitTiers]:
    ids_by_tier = defaultdict(list)
    for class_key, profit, product_id in _rows(
        candidates, "class_key", "potential_profit", "product_id"
    ):
        ids_by_tier[class_key, profit].append(product_id)
    tiers_by_class = defaultdict(list)
    for class_key, profit in sorted(ids_by_tier):
        tiers_by_class[class_key].append(
            (math.log(profit), sorted(ids_by_tier[class_key, profit], reverse=True))
        )
    return dict(tiers_by_class)


def _pop_best_candidate(
    tiers_by_class: dict[str, ProfitTiers], pressure: dict[str, int]
) -> tuple[int, str, float]:
    """Remove the top-scoring product from ``tiers_by_class`` and return its id, class and log profit."""
    # Subtract the minimum pressure so that rounding error on large values does not exceed the tie tolerance.
    min_pressure = min(pressure[class_key] for class_key in tiers_by_class)
    best_score = max(
        tiers[-1][0] - (pressure[class_key] - min_pressure)
        for class_key, tiers in tiers_by_class.items()
    )
    tied_candidates = []
    for class_key, tiers in tiers_by_class.items():
        min_log_profit = (
            best_score
            + math.log1p(-TIE_TOLERANCE)
            + (pressure[class_key] - min_pressure)
        )
        for index in reversed(range(len(tiers))):
            log_profit, product_ids = tiers[index]
            if log_profit < min_log_profit:
                break
            tied_candidates.append((product_ids[-1], class_key, index))

    product_id, class_key, index = min(tied_candidates)
    log_profit, product_ids = tiers_by_class[class_key][index]
    product_ids.pop()
    if not product_ids:
        del tiers_by_class[class_key][index]
    if not tiers_by_class[class_key]:
        del tiers_by_class[class_key]
    return product_id, class_key, log_profit
