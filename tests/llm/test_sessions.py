import contextlib

from scoped_retrieval.llm.sessions import LOW_FOOTPRINT_CONF, frugal


def test_overlapping_contexts_restore_session_conf(spark):
    def get_conf() -> dict:
        return {key: spark.conf.get(key, None) for key in LOW_FOOTPRINT_CONF}

    original_conf = get_conf()
    with contextlib.ExitStack() as first_context:
        first_context.enter_context(frugal(spark))
        with frugal(spark):
            first_context.close()
            assert get_conf() == LOW_FOOTPRINT_CONF
    assert get_conf() == original_conf == dict.fromkeys(LOW_FOOTPRINT_CONF)
