"""Helpers to read physical plans in tests."""

import contextlib
import io


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
