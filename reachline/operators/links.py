"""Find groups of customers connected through shared phones, such as households and workplaces.

Groups are connected components, found by local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration
reseeds a hash and relabels every node with the lowest-hash node within two hops. A star contracts to one node at once,
paths lose a constant fraction of their nodes per iteration, and a fully contracted component needs no further work.
"""

from itertools import count

from pyspark.sql import DataFrame

from reachline.functions.sql import exprs
from reachline.operators.joins import lookup_join, union_by_name
from reachline.scratch import materialize, materialize_with_count


def find_linked_groups(pairs: DataFrame) -> DataFrame:
    """Return each customer with their group's ID (its smallest customer ID), customer count and phone count.

    ``pairs`` must be distinct. Customers sharing a phone link only to the one with the smallest ID, not pairwise.
    """
    pairs = materialize(pairs)
    phones = materialize(
        pairs.groupBy("phone").agg(
            *exprs("min(customer_id) AS anchor", "count(*) AS n_holders")
        )
    )
    shared_pairs = lookup_join(
        pairs,
        phones.filter("n_holders > 1").drop("n_holders"),
        on=["phone"],
        how="inner",
    )
    edges = shared_pairs.filter("customer_id != anchor").selectExpr(
        "anchor AS a", "customer_id AS b"
    )

    # Attribute each phone to its smallest customer ID so it is counted once per group.
    customer_phones = union_by_name(
        pairs.select("customer_id"), phones.selectExpr("anchor AS customer_id", "phone")
    )
    customers = customer_phones.groupBy("customer_id").agg(
        *exprs("count(phone) AS n_phones")
    )
    labels = connected_components(edges).toDF("customer_id", "label")
    members = materialize(
        customers.join(labels, "customer_id", "left").selectExpr(
            "customer_id", "n_phones", "coalesce(label, customer_id) AS label"
        )
    )
    groups = members.groupBy("label").agg(
        *exprs(
            "min(customer_id) AS group_id",
            "count(*) AS n_customers",
            "sum(n_phones) AS n_phones",
        )
    )
    return lookup_join(
        members.drop("n_phones"), groups, on=["label"], how="inner"
    ).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list ``(a, b)`` a ``label`` that identifies its connected component."""
    edges = materialize(edges)
    contractions = []
    for seed in count():
        adjacency = edges.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        one_hop_labels = materialize(
            _pick_min_hash_label(
                adjacency.selectExpr("node", "explode(array(node, other)) AS label"),
                seed,
            )
        )
        candidates = lookup_join(
            adjacency, one_hop_labels.toDF("other", "label"), on=["other"], how="inner"
        )
        labels = materialize(_pick_min_hash_label(candidates, seed))
        contractions.append(labels)
        edges, n_edges = materialize_with_count(_relabel_edges(edges, labels))
        if not n_edges:
            break

    final_labels = contractions.pop()
    for labels in reversed(contractions):
        resolved = lookup_join(
            labels, final_labels.toDF("label", "final_label"), on=["label"], how="left"
        )
        final_labels = materialize(
            resolved.selectExpr("node", "coalesce(final_label, label) AS label")
        )
    return final_labels


def _pick_min_hash_label(candidates: DataFrame, seed: int) -> DataFrame:
    return candidates.groupBy("node").agg(
        *exprs(f"min_by(label, xxhash64({seed}, label)) AS label")
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    labelled = edges
    for endpoint in ("a", "b"):
        labelled = lookup_join(
            labelled,
            labels.toDF(endpoint, f"label_{endpoint}"),
            on=[endpoint],
            how="inner",
            probe=edges,
        )
    cross_edges = labelled.filter("label_a != label_b")
    return cross_edges.selectExpr(
        "least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b"
    ).distinct()
