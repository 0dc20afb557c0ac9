"""JDBC helpers that need no live database: options, credentials in text, row shaping."""

import datetime as dt

from brewlake.sources.jdbc import CRM_COLUMNS, JdbcConnection, RangeSplit, crm_rows, split_options


def test_password_never_in_text():
    # Made-up credentials for the test.
    conn = JdbcConnection("jdbc:mysql://db.invalid:3306/shop", "com.mysql.cj.jdbc.Driver", "loader", "s3cret-made-up")
    assert "s3cret-made-up" not in str(conn) and "s3cret-made-up" not in repr(conn)
    assert conn.options()["password"] == "s3cret-made-up"


def test_split_options():
    assert split_options(None) == {}
    opts = split_options(RangeSplit("id", 1, 1000, 8))
    assert opts == {"partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "8"}


def test_crm_rows_order_and_types(spark):
    df = spark.createDataFrame([("e@x.test", "F", "L", 3, dt.datetime(2024, 1, 1), None)],
                               "email string, first_name string, last_name string, id int, created timestamp_ntz, updated timestamp_ntz")
    out = crm_rows(df)
    assert tuple(out.columns) == CRM_COLUMNS
    assert dict(out.dtypes)["id"] == "bigint"


def test_cluster_settings_scale_with_input():
    from brewlake.session import cluster_settings

    small = cluster_settings(10 << 30)
    large = cluster_settings(100 * 10**12)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(large["spark.sql.shuffle.partitions"]) > 300_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_password_in_the_url_never_in_text():
    # Made-up credentials for the test.
    for url in ("jdbc:mysql://db.invalid/shop?user=a&password=s3cret", "jdbc:sqlserver://db.invalid;password=s3cret",
                "jdbc:mysql://a:s3cret@db.invalid/shop"):
        conn = JdbcConnection(url, "some.Driver")
        assert "s3cret" not in f"{conn} {conn!r} {conn.address}" and "db.invalid" in conn.address
        assert conn.options()["url"] == url
