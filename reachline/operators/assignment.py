"""Greedy phone assignment, so that a campaign dials each number for at most one customer.

Pairs are ranked in a global calling order. A pair is assigned unless its phone went to an earlier pair or its
customer's slots are full. Most pairs can be resolved in parallel: one that ranks first for its phone and within its
customer's remaining slots is assigned regardless of the others. Conflict chains, where each rejected pair displaces
the next, cannot be parallelized, so a bounded batch of the top pending pairs is processed sequentially instead.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.sql import exprs
from reachline.operators.joins import lookup_join, union_by_name
from reachline.operators.ranking import CALLING_ORDER, with_phone_rank
from reachline.operators.running import top_n_per_group, with_row_number
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize, materialize_with_count

MAX_PAIRS_IN_ORDER = 50_000


def assign_phones(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the assigned pairs for identified customers, with ``slot``, ``score``, ``phone_rank`` and ``n_claims``."""
    ranked = with_phone_rank(
        scored.filter("customer_id > 0").select(*PAIR_KEY, "score", "last_success_ts")
    )
    claims, n_pending = materialize_with_count(
        with_row_number(ranked, [], [*CALLING_ORDER, "customer_id"], "position")
    )
    pending = claims.selectExpr("position", *PAIR_KEY, f"{rules.dialer_slots}L AS room")
    batches = [pending.limit(0)]
    prev_n_pending = 2 * n_pending
    while n_pending:
        assignments = _find_guaranteed_assignments(pending, rules)
        if 2 * n_pending > prev_n_pending:
            assignments = assignments.union(_assign_top_claims(pending)).distinct()
        batches.append(materialize(assignments))
        prev_n_pending, (pending, n_pending) = n_pending, materialize_with_count(
            _get_remaining_claims(pending, batches[-1])
        )

    assigned = materialize(claims.join(union_by_name(*batches), "position", "semi"))
    slots = top_n_per_group(
        assigned, ["customer_id"], ["position"], rules.dialer_slots, "slot"
    )
    with_claim_counts = slots.join(
        claims.groupBy("phone").agg(*exprs("count(*) AS n_claims")), "phone"
    )
    return with_claim_counts.select(
        "customer_id", "slot", "phone", "score", "phone_rank", "n_claims"
    )


def _find_guaranteed_assignments(pending: DataFrame, rules: Rules) -> DataFrame:
    first_per_phone = (
        pending.groupBy("phone")
        .agg(*exprs("min(position) AS position"))
        .select("position")
    )
    eligible = top_n_per_group(
        pending, ["customer_id"], ["position"], rules.dialer_slots, "place"
    ).filter("place <= room")
    return eligible.drop("place").join(first_per_phone, "position", "semi")


def _assign_top_claims(pending: DataFrame) -> DataFrame:
    def assign_sequentially(pairs: pa.Table) -> pa.Table:
        assigned_phones = set()
        slots_used = Counter()
        assignments = []
        for pair in pairs.sort_by("position").to_pylist():
            if (
                pair["phone"] not in assigned_phones
                and slots_used[pair["customer_id"]] < pair["room"]
            ):
                assigned_phones.add(pair["phone"])
                slots_used[pair["customer_id"]] += 1
                assignments.append(pair)
        return pa.Table.from_pylist(assignments, pairs.schema)

    top_claims = pending.orderBy("position").limit(MAX_PAIRS_IN_ORDER)
    return top_claims.groupBy().applyInArrow(assign_sequentially, pending.schema)


def _get_remaining_claims(pending: DataFrame, assigned: DataFrame) -> DataFrame:
    available = lookup_join(pending, assigned.select("phone"), on=["phone"], how="anti")
    joined = lookup_join(
        available,
        assigned.groupBy("customer_id").count(),
        on=["customer_id"],
        how="left",
        probe=pending,
    )
    return joined.selectExpr(
        "position", *PAIR_KEY, "room - coalesce(count, 0) AS room"
    ).filter("room > 0")
