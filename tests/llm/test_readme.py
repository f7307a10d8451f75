import re
from pathlib import Path

from tests.llm.support import prose


def test_corpus_example_filters_deduplicates_and_packs_articles(spark, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    articles = [prose(0), prose(1), prose(1), prose(2, 10), prose(3)]
    pages_df = spark.createDataFrame(
        [
            (n, f"http://example.org/{n}", f"<p>{text}")
            for n, text in enumerate(articles)
        ],
        "page_id LONG, url STRING, html STRING",
    )
    namespace = {"spark": spark, "folder": str(tmp_path / "texts"), "pages": pages_df}
    namespace["blocklist"] = pages_df.filter("page_id = 0")
    exec(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert sorted(
        p.doc_id for row in namespace["sequences"].collect() for p in row.pieces
    ) == [1, 4]
