import datetime as dt

from totewise import schemas
from totewise.operators import catalog

NOW = dt.datetime(2025, 10, 6, 12)


def test_validation_reasons_and_prices(spark):
    rows = [(1, "Espresso", "Ethiopia", "12abc", None), (2, "Blend", "Brazil", "1e3", ""),
            (3, "", "Brazil", "5", None), (4, "   ", "Brazil", "5", None), (5, "A", None, "5", None),
            (6, "A", "B", "0", None), (7, "A", "B", "abc", None), (8, "A", "B", "-1", None),
            (9, "A", "B", "123456789012", None), (10, "x" * 101, "B", "5", None), (11, "A", "B", " 9.995", None),
            (12, "A", "B", "", None), (13, "A", "B", None, None), (14, "A", "B", "-0.0", None)]
    df = spark.createDataFrame([(*r, NOW) for r in rows], schemas.CATALOG_SUBMISSIONS)
    got = {r.request_id: (r.status, None if r.price_value is None else str(r.price_value))
           for r in catalog.validate_catalog_rows(df).collect()}
    assert got == {1: ("valid", "12.00"), 2: ("valid", "1000.00"), 3: ("no_name", None), 4: ("valid", "5.00"),
                   5: ("no_origin", None), 6: ("no_price", None), 7: ("no_price", None), 8: ("valid", "-1.00"),
                   9: ("bad_price", None), 10: ("too_long", None), 11: ("valid", "10.00"), 12: ("no_price", None),
                   13: ("no_price", None), 14: ("no_price", None)}


def test_insert_and_listing(spark):
    base = spark.createDataFrame([(1, "Espresso Roast", "Latin America", 12.50, "a.jpg", NOW),
                                  (2, "Pike Place Roast", "Worldwide", 14.00, "b.jpg", NOW),
                                  (3, "Ethiopia Yirgacheffe", "Ethiopia", 18.75, None, NOW)],
                                 "id int, name string, origin string, price double, image_url string, created_at timestamp_ntz")
    base = base.selectExpr("id", "name", "origin", "cast(price as decimal(10,2)) price", "image_url", "created_at")
    subs = spark.createDataFrame([(10, "New", "Kenya", "9.5", None, NOW), (11, "", "Kenya", "9.5", None, NOW),
                                  (12, "Later", "Peru", "7", "c.jpg", NOW + dt.timedelta(seconds=1)),
                                  (9, "Same time", "Peru", "7", "", NOW)], schemas.CATALOG_SUBMISSIONS)
    out = catalog.append_catalog(base, subs, NOW)
    got = {r.id: (r.name, r.image_url) for r in out.collect()}
    assert got[4] == ("Same time", catalog.config.DEFAULT_CATALOG_IMAGE)
    assert got[5] == ("New", catalog.config.DEFAULT_CATALOG_IMAGE)
    assert got[6] == ("Later", "c.jpg")
    assert len(got) == 6
    listed = catalog.list_catalog(out).collect()
    assert [r.id for r in listed] == [6, 5, 4, 3, 2, 1]
    assert listed[1].price_text == "$9.50"
    assert listed[3].image == catalog.config.PLACEHOLDER_CATALOG_IMAGE
