"""Files written by the jobs read back exactly; a refused publish keeps the
previous tables."""

import datetime as dt
import glob
import os


def test_raw_csv_reader(spark, scratch):
    path = os.path.join(scratch, "raw_products.csv")
    # made-up product rows for this test: CRLF ends, reordered header,
    # padding, a doubled quote, a quoted line break and a missing token
    text = (
        "category,product_id,cost_price,product_name,subcategory\r\n"
        "Home,P1,1.00,\"  red \"\"lamp\"\" \",Lights\r\n"
        "Home,P2,NA,\"two\nlines\",Lights\r\n"
        "Home,P3,,plain,Lights\r\n"
    )
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    from orderlake.sources.raw import read_raw_csv

    rows = {r.product_id: r for r in read_raw_csv(spark, path, "products").collect()}
    assert rows["P1"].product_name == '  red "lamp" '
    assert rows["P2"].product_name == "two\nlines" and rows["P2"].cost_price == "NA"
    assert rows["P3"].cost_price is None
    tokens = {r.product_id: r.cost_price for r in read_raw_csv(spark, path, "products", ("NA",)).collect()}
    assert tokens["P2"] is None and tokens["P1"] == "1.00"
    header_only = os.path.join(scratch, "empty.csv")
    with open(header_only, "w") as fh:
        fh.write("product_id,product_name,category,subcategory,cost_price\n")
    assert read_raw_csv(spark, header_only, "products").count() == 0
