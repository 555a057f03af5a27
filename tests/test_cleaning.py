import math

import pytest

from larder import Feature, FeatureSpec
from larder.jobs.cleaning import validate_numeric_columns, write_clean_rows
from larder.operators import cleaning, sampling
from larder.plans import cleaning as queries
from larder.plans import clusters, inputs
from larder.sources.tables import create_small_df
from tests import made_up, support
from tests.made_up import NUTRIENT_PROFILES

SALT_SPEC = FeatureSpec((Feature("salt.g-100", 0, 20),))


def create_salt_df(spark, values, dtype="string"):
    return create_small_df(
        spark, [(value,) for value in values], f"`salt.g-100` {dtype}"
    )


def test_error_lists_all_missing_columns_in_order(spark, awkward, tmp_path):
    raw_df = inputs.read_raw_products(spark, awkward).drop("salt_100g")
    raw_df = raw_df.withColumnRenamed("brands", "Brands")
    with pytest.raises(cleaning.MissingColumnsError, match="brands, salt_100g$"):
        write_clean_rows(raw_df, tmp_path / "clean")
    assert not (tmp_path / "clean").exists()


def test_bounds_are_inclusive_and_infinity_is_complete_but_out_of_range(spark):
    df = create_salt_df(
        spark, ["0", "20", "20.01", "-0.1", "Infinity", "NaN", None, "?"]
    )
    complete_df = cleaning.drop_incomplete(
        cleaning.parse_features(df, SALT_SPEC), SALT_SPEC
    )
    assert [value for (value,) in complete_df.collect()] == [
        0,
        20,
        20.01,
        -0.1,
        math.inf,
    ]
    assert [value for (value,) in cleaning.clean(df, SALT_SPEC).collect()] == [0, 20]


def test_numeric_columns_are_cleaned_without_parsing(spark):
    assert cleaning.clean(
        create_salt_df(spark, [3, 21, None], "int"), SALT_SPEC
    ).collect() == [(3.0,)]


def test_cleaning_is_idempotent(spark, awkward, tmp_path):
    path = tmp_path / "clean"
    initial_df = made_up.frame(
        spark, "food_products", made_up.make_products(NUTRIENT_PROFILES)
    )
    write_clean_rows(initial_df, path, ["row_id"])
    stored_df = write_clean_rows(
        inputs.read_raw_products(spark, awkward), path, ["row_id"]
    )
    assert stored_df.count() == len(support.get_clean_products(awkward))
    assert sorted(cleaning.clean(stored_df).collect()) == sorted(stored_df.collect())


def test_require_min_rows_counts_duplicate_rows(spark):
    assert cleaning.require_min_rows(create_salt_df(spark, ["1"] * 5), 5).count() == 5
    with pytest.raises(cleaning.TooFewRowsError, match="at least 5 rows, but only 4"):
        cleaning.require_min_rows(create_salt_df(spark, ["1", "2", "3", "4"]), 5)


def test_numeric_validation_reports_all_malformed_values_on_failure(spark):
    rows = made_up.make_products(
        [NUTRIENT_PROFILES[0], ("12 g", 1, 1, 1, 1, 1), (1, 1, 1, 1, 1, "?")]
    )
    failed = validate_numeric_columns(
        made_up.frame(spark, "food_products", rows), "row_id"
    )
    assert failed.failure.endswith(("energy_kcal_100g: '12 g'", "salt_100g: '?'"))
    assert sorted(failed.malformed.collect()) == [
        ("energy_kcal_100g", "12 g", 1, 1),
        ("salt_100g", "?", 1, 2),
    ]
    passed = validate_numeric_columns(
        made_up.frame(spark, "food_products", rows[:1]), "row_id"
    )
    assert passed.failure is None and passed.malformed.isEmpty()


@pytest.mark.parametrize("tables", ["sample", "awkward"], indirect=True)
def test_bernoulli_sample_is_deterministic_and_keeps_a_fifth_of_clean_rows(
    spark, tables
):
    products = support.get_clean_products(tables).select(["row_id", *made_up.FEATURES])
    sampled = queries.bernoulli_sample(spark, tables).collect()
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(
        support.to_tuples(products)
    )
    assert abs(len(sampled) - 0.2 * len(products)) <= 2 * math.sqrt(len(products))
    assert queries.bernoulli_sample(spark, tables).collect() == sampled


def test_bernoulli_sample_handles_boundary_and_out_of_range_fractions(spark):
    df = spark.range(50)
    assert [
        sampling.bernoulli_sample(df, fraction).count() for fraction in (0, 1, 1.5)
    ] == [0, 50, 50]
    with pytest.raises(ValueError, match="negative"):
        sampling.bernoulli_sample(df, -0.1)


def test_keyed_sample_is_independent_of_partitioning_and_monotonic_in_fraction(spark):
    df = spark.range(1000)
    sampled = set(sampling.keyed_sample(df, "id", 0.2).collect())
    assert sampled == set(sampling.keyed_sample(df.repartition(7), "id", 0.2).collect())
    assert sampled < set(sampling.keyed_sample(df, "id", 0.4).collect())


@pytest.mark.parametrize("tables", ["sample", "awkward"], indirect=True)
def test_review_sample_is_balanced_and_weights_sum_to_cluster_sizes(spark, tables):
    labelled = (
        support.get_clean_products(tables).select(["row_id", "cluster_id"]).to_pandas()
    )
    review_sample = clusters.cluster_review_sample(spark, tables).toPandas()
    assert review_sample.row_id.is_unique
    for cluster_id, members in labelled.groupby("cluster_id"):
        sampled = review_sample[review_sample.cluster_id == cluster_id]
        assert (
            len(sampled) == min(100, len(members))
            and sampled.row_id.isin(members.row_id).all()
        )
        assert sampled.weight.sum() == pytest.approx(len(members))
        assert 0.25 <= (sampled.row_id < members.row_id.median()).mean() <= 0.75
