"""Main text extraction from web pages using boosted trees over DOM nodes."""

from tabulyst.llm.html.extraction import ContentModel, fit_content_model
from tabulyst.llm.html.layouts import labelled_pages

__all__ = ["ContentModel", "fit_content_model", "labelled_pages"]
