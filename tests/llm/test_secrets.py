"""Secrets among each other and ordinary names.  All keys are made up."""

import random
import string

import pytest

from ledger_analytics.llm.secrets import span_finder

ALPHABETS = {"mixed": string.ascii_letters + string.digits, "lower": string.ascii_lowercase + string.digits,
             "base64": string.ascii_letters + string.digits + "+/"}


@pytest.mark.parametrize("alphabet", ALPHABETS)
@pytest.mark.parametrize("keys", [1, 2, 3, 5, 10, 50])
def test_keys_that_stand_together(alphabet, keys):
    rng, find, found, total = random.Random(keys), span_finder(), 0, 0
    for _ in range(max(4, 60 // keys)):
        values = ["".join(rng.choices(ALPHABETS[alphabet], k=40)) for _ in range(keys)]
        text = "# settings of the shop\nhost = db.example\n" + "".join(
            f"{rng.choice(['mail', 'pay', 'map'])}_credential = {value}\n" for value in values)
        spans = [text[start:end] for _, start, end in find(text)]
        found += sum(any(value in span for span in spans) for value in values)
        total += keys
    assert found >= 0.95 * total


def test_ordinary_names_stay():
    names = ["oauth2_client_configuration", "getUserAccountSettings2", "payment-processing-worker-42", "EnableMultiFactorAuth2",
             "reports/monthly/summary_2024", "node-exporter-metrics-9100", "https-proxy-listener-8080", "2024-01-01T00-00-00"]
    find = span_finder()
    assert [n for n in names if find(f"host = db.example\nkey credential = {n}\nport = 5432\n")] == []
