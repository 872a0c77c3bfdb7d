"""The web API transport's request and answer handling (no network used)."""

import pickle

from geotally.sources.webapi import SurveyApiTransport, rows_to_records


def test_rows_become_records():
    # Made-up answer in the API's array-of-arrays form.
    payload = [["NAME", "B05001_001E", "state", "county"],
               ["Lake County, Alder", "1200", "07", "003"]]
    assert rows_to_records(payload) == [{"NAME": "Lake County, Alder", "B05001_001E": "1200",
                                         "state": "07", "county": "003"}]
    assert rows_to_records([]) == []


def test_url_and_key_handling():
    t = SurveyApiTransport(base_url="https://example.invalid/data", key="made-up-key")
    url = t.url(["NAME", "B05001_001E"], "county subdivision:*", "state:07 county:003", 2022)
    assert url.startswith("https://example.invalid/data/2022/acs/acs5?get=NAME,B05001_001E")
    assert "for=county+subdivision:*" in url and "in=state:07+county:003" in url
    assert "key=made-up-key" in url
    assert "key=" not in t.url(["NAME"], "county:*", "state:07", 2022, with_key=False)
    assert pickle.loads(pickle.dumps(t)).key == "made-up-key"
