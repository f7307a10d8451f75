"""Expected results shared by several job tests, computed with the brute-force reference."""

from tests.support import brute_force
from tests.support.compare import read_deduplicated_rows, read_rows

FIRST = ["user_a", "user_b"]
LATER = ["user_b", "user_c"]


def expected_chunks_for_both_batches(data_dir: str) -> list[dict]:
    first_batch = read_rows(data_dir, "articles")
    next_batch = read_rows(data_dir, "articles_next")
    for article in first_batch:
        if article in next_batch:
            next_batch.remove(article)
    initial_chunks = brute_force.chunks(first_batch, access_list=FIRST)
    return initial_chunks + brute_force.chunks(next_batch, access_list=LATER)


def expected_answers(data_dir: str) -> list[dict]:
    index = brute_force.build_text_index(read_rows(data_dir, "passages"))
    return [
        line | brute_force.answer_request(brute_force.parse_body(line["body"]), index)
        for line in read_deduplicated_rows(data_dir, "request_lines")
    ]
