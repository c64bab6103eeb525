"""Asset classification rules on printed names made up for the test."""

from tradelake.operators import assets


def test_classes_tickers_and_issuers(spark):
    names = ["ACME ENERGIA ON", "FII NORTE LOG NORT11 CI", "BETA S/A PNB", "GAMA SEGUROS UNT", "VISTA", "#"]
    df = spark.createDataFrame([(n, "B") for n in names], "asset string, operation string")
    got = {r.asset: (r.issuer, r.ticker, r.share_class, r.asset_type) for r in assets.asset_classes(df).collect()}
    assert got == {
        "ACME ENERGIA ON": ("ACME ENERGIA", None, "ON", "share"),
        "FII NORTE LOG NORT11 CI": ("NORTE LOG", "NORT11", "CI", "fund"),
        "BETA S/A PNB": ("BETA S/A", None, "PNB", "share"),
        "GAMA SEGUROS UNT": ("GAMA SEGUROS", None, "UNT", "unit"),
        "VISTA": ("VISTA", None, None, "unknown"),
        "#": ("#", None, None, "unknown"),
    }
