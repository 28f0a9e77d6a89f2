import re

from skyledger.catalogue import TOPICS, get_all_queries, get_topic_queries


def test_query_names_are_unique_across_packages():
    assert len(get_all_queries()) == sum(
        len(get_topic_queries(topic)) for topic in TOPICS
    )
