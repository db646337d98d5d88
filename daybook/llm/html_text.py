"""Extract visible text from web pages using a text-browser layout. Requires no shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import map_arrays
from daybook.llm.columns import with_struct_fields
from daybook.llm.html_conditions import Viewport
from daybook.llm.html_layout import Layout
from daybook.llm.html_tree import Page

# A 1 MB page can require gigabytes of padding, which would exhaust a task's memory.
MAX_PADDING = 64 << 20


def extract_text(
    pages_df: DataFrame,
    html: str = "html",
    max_padding: int = MAX_PADDING,
    viewport: Viewport = Viewport(),
) -> DataFrame:
    """Add columns with each page's `title` and full visible `text`.

    Blocks start on a new line and paragraphs are separated by a blank line. List items keep their
    markers and preformatted text keeps its whitespace. Cells in both HTML and CSS tables are
    aligned in columns of any width and span. Scripts, styles and comments are excluded, as is
    content hidden by attributes or the page's own style sheets at the given `viewport` size.
    Navigation, footers and form field values are visible, so they are included.

    The text is null for null HTML and empty for HTML with no visible content. The title is null if
    the page has none. Malformed markup is repaired, pages are rendered in full regardless of length
    or depth, and output is deterministic. If indentation and column alignment would need more than
    `max_padding` spaces in total, the page keeps its text and line breaks but uses two-space gaps.
    """
    return_type = pa.struct({"title": pa.string(), "text": pa.string()})

    def render_batch(sources: pa.Array) -> pa.Array:
        rendered = (
            render_page(source, max_padding, viewport) for source in sources.to_pylist()
        )
        return pa.array(rendered, return_type)

    rendered = map_arrays(
        F.col(html), "title string, text string", lambda: render_batch
    )
    return with_struct_fields(pages_df, rendered)


def render_page(
    source: str | None, max_padding: int = MAX_PADDING, viewport: Viewport = Viewport()
) -> tuple[str | None, str | None]:
    """Return the title and visible text of a single page."""
    if source is None:
        return None, None
    page = Page(source)
    return page.title, Layout(page, viewport).text(max_padding)
