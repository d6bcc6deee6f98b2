"""Text operators after an HTML job in the same session."""

from mietwerk.llm.passages import remove_repeated_passages
from mietwerk.llm.shingle_join import near_duplicates
from mietwerk.plans import catalog


def test_text_operators_run_after_html_jobs(spark, small):
    assert catalog.page_links(spark, small).count() > 0
    docs = spark.createDataFrame([(i, "one and the same text of nine words here") for i in range(3)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
    assert {r.n_removed for r in remove_repeated_passages(docs, length=4).collect()} == {9}
