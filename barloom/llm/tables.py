"""The corpus tables and their declared schemas."""

from barloom.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<double>")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
