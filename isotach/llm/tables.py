"""Corpus input tables and their schemas."""

from isotach.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = InputTable("pages", "page_id bigint, url string, html string")
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
