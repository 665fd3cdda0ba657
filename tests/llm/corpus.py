"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from cartilha.sources.scratch import create_local_df

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMN_NAMES = (
    "row doc text_hash words lines line place position removed cleaned score rate copy copies document size count "
    "bucket first kept component_id n_shingles start length offset token_ids serial slice parts spans template "
    "section vector original scope _salt a.b"
).split()


def generate_text(seed, n_words):
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def replace_words(text, positions, prefix="changed"):
    """Replace the words at the given positions with numbered placeholders."""
    return " ".join(
        f"{prefix}{n}" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


def documents(spark, records):
    """Create a multi-partition DataFrame from (id, text) or (id, text, source) records."""
    rows = [
        (doc_id, text, "en", *(rest or ["web"]), None if text is None else len(text))
        for doc_id, text, *rest in records
    ]
    return create_local_df(spark, rows, DOCUMENT_COLUMNS).repartition(3)


def with_colliding_columns(df):
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def brute_force_components(nodes, edges):
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    converged = False
    while not converged:
        converged = True
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                converged = False
    return labels


def brute_force_edges(items, predicate):
    """Compare all pairs of dict values and return the key pairs whose values satisfy ``predicate``."""
    return [
        (src, dst)
        for src, dst in combinations(items, 2)
        if predicate(items[src], items[dst])
    ]


def assert_runs_in_the_jvm(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Pandas",
            "InArrow",
            "CartesianProduct",
            "NestedLoop",
        )
    )
