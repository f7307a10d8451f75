import re
from pathlib import Path

from scoped_retrieval.sources.inputs import InputTables
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    index_by_key,
    read_deduplicated_rows,
)
from tests.support.expected import expected_chunks_for_both_batches


def test_readme_example_returns_expected_answers(spark, awkward_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    inputs = InputTables(spark, awkward_dir)
    namespace = {
        "spark": spark,
        "folder": str(tmp_path),
        "articles": inputs.read("articles"),
        "later_articles": inputs.read("articles_next"),
        "requests": inputs.distinct("requests"),
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)

    index = brute_force.build_text_index(
        list(index_by_key(expected_chunks_for_both_batches(awkward_dir)).values())
    )
    expected = [
        {"request_id": request["request_id"]}
        | brute_force.answer_request(request, index)
        for request in read_deduplicated_rows(awkward_dir, "requests")
    ]
    assert_rows_equal(namespace["answers"].select(*expected[0]), expected)
