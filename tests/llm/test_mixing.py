import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm.mixing import Mixture, assign_cyclic_weights
from foldwise.llm.rows import uniform, word_count
from tests.llm.samples import EDGE_CASE_ROWS, split_on_whitespace
from tests.support import assert_rows_equal, get_physical_plan, setting

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, n long, worth double"
WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture
def sized(table):
    rng = np.random.default_rng(0)
    sources = rng.choice(["hot", "a", "b", None], 3000, p=[0.6, 0.2, 0.15, 0.05])
    columns = sources, rng.integers(0, 500, 3000).tolist(), rng.lognormal(0, 1, 3000)
    return table(zip(range(3000), *columns), SIZED_DOCUMENT_SCHEMA)


def test_weights_cycle_in_code_point_order_with_nulls_last(table):
    df = table([(name,) for name in ["é", "b", None, "B", "", "b"]], "source string")
    expected = [("", 5.0), ("B", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]
    assert_rows_equal(assign_cyclic_weights(df, (5, 2, 1)), expected)


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(table):
    sizes = {"a": 10, "b": 45, "c": 100, "unweighted": 45}
    df = table(
        [(n, *source, 1.0) for n, source in enumerate(sizes.items())],
        SIZED_DOCUMENT_SCHEMA,
    )
    weights = table(
        [("a", 5.0), ("b", 2.0), ("c", 1.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    # Budget of 300: "a" is capped from 187.5 to 20, then "b" from 186.7 to 90; "c" gets the rest.
    allocation_df = Mixture(
        df, weights, F.col("n"), budget=1.5, max_copies=2
    ).allocation()
    expected = [
        ("a", 20.0, 20),
        ("b", 90.0, 90),
        ("c", 190.0, 200),
        ("unweighted", 0.0, 0),
    ]
    assert_rows_equal(allocation_df.select("source", "target", "taken"), expected)


@pytest.mark.parametrize("fixed", ["size", "documents"])
def test_sample_is_a_prefix_of_the_pareto_ranking(sized, fixed):
    weights = assign_cyclic_weights(sized, (2, 1, 5))
    mixture = Mixture(sized, weights, F.col("n"), 1.2, 3, F.col("worth"), fixed)
    allocation_df = mixture.allocation().withColumn(
        "u", uniform(42, F.col("doc_id"), F.col("size"))
    )
    for _, source_df in allocation_df.toPandas().groupby("source", dropna=False):
        full_copies, fraction = divmod(source_df.target.iloc[0] / source_df.n.sum(), 1)
        costs = source_df.n if fixed == "size" else source_df.n**0
        quota = fraction * costs.sum()
        p = source_df.worth * quota / (source_df.worth * costs).sum()
        odds = (source_df.u / (1 - source_df.u) / (p / (1 - p))).where(
            p < 1, source_df.u - 1
        )
        ranked_costs = costs[odds.sort_values().index]
        is_sampled = (ranked_costs.cumsum() - ranked_costs / 2 <= quota) & (
            fraction > 0
        )
        assert (source_df.copies == full_copies + is_sampled[source_df.index]).all()
        assert abs(ranked_costs[is_sampled].sum() - quota) <= costs.max() / 2


def test_inclusion_probability_is_proportional_to_importance(spark, table):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "1 + id % 3 AS worth"
    )
    mixture = Mixture(
        df, table([("s", 1.0)], WEIGHT_SCHEMA), F.lit(1), 0.4, importance=F.col("worth")
    )
    sample_counts = dict(mixture.documents().groupBy("worth").count().collect())
    assert sum(sample_counts.values()) == 12_000
    assert sample_counts == pytest.approx({1: 2000, 2: 4000, 3: 6000}, abs=150)
    assert not any(
        keyword in get_physical_plan(mixture.documents())
        for keyword in ("Python", "hashpartitioning")
    )


def test_partitioning_and_join_strategy_do_not_affect_allocation(spark, sized):
    def allocate(df):
        weights = assign_cyclic_weights(df, (1, 2))
        return Mixture(df, weights, F.col("n"), 0.7).allocation().collect()

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffled = allocate(sized.repartition(5))
    assert_rows_equal(shuffled, allocate(sized))


def test_edge_case_rows_are_allocated_and_replicated_unchanged(odd_documents):
    weights = assign_cyclic_weights(odd_documents, (5, 2, 1))
    mixture = Mixture(odd_documents, weights, word_count("text"), 1.5, 2, F.lit(None))
    allocations = mixture.allocation().collect()
    assert len(allocations) == len(EDGE_CASE_ROWS)
    assert all(row.size == len(split_on_whitespace(row.text)) for row in allocations)
    assert all(
        row.taken == row.copies * row.size <= 2 * row.size for row in allocations
    )
    mixed_df = mixture.documents()
    assert mixed_df.schema.simpleString() == odd_documents.schema.simpleString()
    expected = [row[:4] for row in allocations for _ in range(row.copies)]
    assert_rows_equal(mixed_df.select(mixed_df.columns[:4]), expected)


def test_empty_table_produces_empty_mixture(no_documents):
    mixture = Mixture(
        no_documents, assign_cyclic_weights(no_documents, (1,)), word_count("text")
    )
    assert mixture.allocation().count() == mixture.documents().count() == 0
