import pytest

from larder.llm import corpus
from tests.llm.support import collect_by_id, create_documents_df


@pytest.mark.parametrize("limit", [2, 1])
def test_anti_join_shuffles_only_above_broadcast_limit(
    spark, configure, monkeypatch, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", limit)
    docs = create_documents_df(spark, [(1, "a"), (2, None), (None, "c")])
    excluded = corpus.pack_documents(
        create_documents_df(spark, [(2, None), (None, "c")])
    )
    result = corpus.unpack_documents(
        corpus.without(corpus.pack_documents(docs), excluded), docs
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert ("Exchange hashpartitioning" in plan) == (limit < 2)
    assert set(collect_by_id(result)) == {1}
