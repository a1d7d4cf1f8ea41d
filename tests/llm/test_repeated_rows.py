"""Rows that share an id, or have none, are kept or dropped one by one."""

from ambulytics.llm.decontaminate import drop_contaminated
from ambulytics.llm.exact_dedup import drop_equal_texts
from ambulytics.llm.jaccard_join import drop_similar_texts
from ambulytics.llm.language import drop_unidentified

ITEM = "which of these seven rivers flows north through the old town"
STORY = "the boat left the harbour at dawn and nobody on the pier saw it go"


def kept(found):
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", "site") for k, t in rows], "doc_id long, text string, lang string, source string")


def test_one_of_several_copies_stays(spark):
    docs = table(spark, [(None, STORY), (2, STORY), (2, STORY), (None, ITEM), (None, ITEM), (3, "short"), (3, "other")])
    want = sorted([(2, STORY), (None, ITEM), (3, "short"), (3, "other")], key=str)
    assert kept(drop_equal_texts(docs)) == want
    assert kept(drop_similar_texts(docs)) == want


def test_only_rows_that_fail_are_dropped(spark):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    docs = table(spark, [(1, STORY), (1, f"{STORY} {ITEM}"), (None, ITEM), (None, STORY)])
    assert kept(drop_contaminated(docs, items)) == sorted([(1, STORY), (None, STORY)], key=str)
    docs = table(spark, [*((k, STORY) for k in range(6)), (5, "123"), (None, "456"), (None, STORY)])
    assert kept(drop_unidentified(docs)) == sorted([*((k, STORY) for k in range(6)), (None, STORY)], key=str)
