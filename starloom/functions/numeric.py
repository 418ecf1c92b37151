"""The form of numbers written as text."""

from __future__ import annotations

# A JSON-style number written as text: optional sign, digits with an optional fraction,
# optional exponent. Surrounding blanks are allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
