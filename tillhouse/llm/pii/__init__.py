"""PII detection and redaction using only built-in DataFrame functions.

High-recall regexes generate overlapping candidate spans (`candidates`). Gradient-boosted trees score each span on
its format and context (`boosting`), and a calibrated threshold per kind selects the spans to redact (`redaction`).
The trees are trained on annotated texts; if none exist, `planting` generates synthetic ones from the corpus.
"""
