"""DataFrame operators: curation, tag matching, questions, text, sentiment, clustering, reports."""
