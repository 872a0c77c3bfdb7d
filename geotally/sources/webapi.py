"""A transport for the survey web API, for use by the harvest's fetch stage.

The API answers ``GET <base>/<year>/acs/acs5?get=<fields>&for=<geo>&in=<geo>``
with a JSON array of arrays whose first row names the columns.  The
transport returns the rows as dicts, the form the fetch stage lands.  It is
a picklable object (executors call it), uses only the standard library, and
keeps the key out of error messages.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Sequence


def rows_to_records(payload: list) -> list[dict]:
    """``[[header...], [values...], ...]`` → one dict per value row."""
    if not payload:
        return []
    header, *rows = payload
    return [dict(zip(header, row)) for row in rows]


class SurveyApiTransport:
    """``transport(fields, geo_for, geo_in, year) -> list[dict]`` over HTTP."""

    def __init__(self, base_url: str = "https://api.census.gov/data",
                 dataset: str = "acs/acs5", key: str | None = None,
                 timeout: float = 120.0):
        self.base_url = base_url.rstrip("/")
        self.dataset = dataset.strip("/")
        self.key = key
        self.timeout = timeout

    def url(self, fields: Sequence[str], geo_for: str, geo_in: str | None, year: int,
            with_key: bool = True) -> str:
        params = [("get", ",".join(fields)), ("for", geo_for)]
        if geo_in:
            params.append(("in", geo_in))
        if with_key and self.key:
            params.append(("key", self.key))
        query = urllib.parse.urlencode(params, safe=",:*")
        return f"{self.base_url}/{int(year)}/{self.dataset}?{query}"

    def __call__(self, fields, geo_for, geo_in, year):
        try:
            with urllib.request.urlopen(self.url(fields, geo_for, geo_in, year),
                                        timeout=self.timeout) as answer:
                text = answer.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            # Report the request without its key.
            raise RuntimeError(f"HTTP {exc.code} for "
                               f"{self.url(fields, geo_for, geo_in, year, with_key=False)}") from None
        if not text.strip():
            return []
        return rows_to_records(json.loads(text))
