"""Every report on tables without rows."""

import pytest

import corpus_pipeline
from feedhealth.llm import (exact_duplicates, html_text, language, language_model, mixing, near_duplicates, quality,
                            sentencepiece_codec, url_filter, warc)

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
          "pages": "page_id long, url string, html string", "labels": "doc_id long, quality int, toxic int"}


@pytest.mark.parametrize("report", [
    quality.quality_report, html_text.page_text_report, url_filter.url_report, mixing.mixing_report, language.language_report,
    language_model.perplexity_report, near_duplicates.near_duplicate_report, exact_duplicates.exact_duplicate_report,
    sentencepiece_codec.encoding_report, warc.archive_report, corpus_pipeline.run])
def test_empty_tables_give_empty_reports(spark, tmp_path, report):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert report(spark, str(tmp_path)).count() == 0
