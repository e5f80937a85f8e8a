"""The parallel fetcher: answers land once, failures stay apart; made-up services answer here."""

import datetime as dt
import json

from quoteflow import schemas
from quoteflow.sources.fetch import Answer, Retries, fetch, requests_for

AT = dt.datetime(2024, 1, 2, 9, 31, 0, 250)


def service(request):
    if request["ticker"] == "DOWN":
        raise TimeoutError("no answer")
    bar = {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}
    body = json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": bar}, "request": request["ticker"]})
    return Answer({"NULL": None, "EMPTY": ""}.get(request["ticker"], body), AT)


def test_a_request_is_repeated_until_it_succeeds(spark, tmp_path):
    marks = str(tmp_path)

    def shaky(request):
        with open(f"{marks}/{request['ticker']}", "a+") as seen:
            seen.write("x")
            seen.seek(0)
            if len(seen.read()) < 3:
                raise ConnectionError("reset")
        return Answer("{}")

    requests = requests_for(spark.createDataFrame([("AAA", "x")], schemas.TICKERS))
    answers, failures = fetch(requests, shaky, str(tmp_path / "fetched"), tasks=1, retries=Retries(3, 0))
    assert answers.count() == 1 and failures.isEmpty()
