"""Plain-SQL statements of what the models return, for checking them.

Each ``sql/<name>.sql`` file states one model over the raw tables as views
under their own names, in a portable dialect (it runs on DuckDB). A file may
embed another model as ``@other_name@``, which expands to that model's SQL in
parentheses. Rounded ratios use integer arithmetic so that half-way cases
round away from zero exactly.
"""

from __future__ import annotations

import os
import re

_PACKAGE = os.path.dirname(os.path.dirname(__file__))
# Statements live beside the code of their queries.
_DIRS = [os.path.join(_PACKAGE, "plans", "sql"), os.path.join(_PACKAGE, "streaming", "sql")]
_INCLUDE = re.compile(r"@([a-z_0-9]+)@")


def _files() -> dict[str, str]:
    out = {}
    for d in _DIRS:
        for f in os.listdir(d):
            if f.endswith(".sql"):
                out[f[:-4]] = os.path.join(d, f)
    return out


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    with open(_files()[name], encoding="utf-8") as fh:
        text = fh.read()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)) + ")", body)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
