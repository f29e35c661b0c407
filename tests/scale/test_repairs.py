"""Tests that only records changed by a repair are credited twice (before and after the repair)."""

from quillrank.operators.repairs import with_repairs


def test_valid_record_is_emitted_once_and_names_are_not_duplicated(spark):
    # Synthetic records: one valid, one with an author in an uppercase tag, and one missing its venue.
    xml_records = [
        '<book key="v">\n<editor>A</editor>\n<booktitle>V</booktitle>\n</book>',
        '<article key="a">\n<author>A</author>\n<AUTHOR>B</AUTHOR>\n<journal>J</journal>\n</article>',
        '<article key="b">\n<author>C</author>\n<crossref>v</crossref>\n</article>',
    ]
    publications_df = spark.createDataFrame(
        list(enumerate(xml_records)), "record_id bigint, record_xml string"
    )
    assert [
        tuple(row)
        for row in with_repairs(publications_df).orderBy("record_id", "after").collect()
    ] == [
        (0, ["A"], "V", True, True),
        (1, ["A"], "J", True, False),
        (1, ["A", "B"], "J", False, True),
        (2, ["C"], None, True, False),
        (2, ["C"], "V", False, True),
    ]
