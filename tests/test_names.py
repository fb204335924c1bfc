"""Name case conversion as column expressions and as table renames."""

import pytest

from tidelake.functions import names

SNAKE = [("Transaction", "transaction"), ("HTTPCode", "h_t_t_p_code"),
         ("paymentStore_Store_id", "payment_store__store_id"), ("_kafka_timestampType", "kafka_timestamp_type"),
         ("", ""), ("Éclair", "éclair")]
CAMEL = [("client_id", "ClientId"), ("last4digits", "Last4Digits"), ("clientId", "Clientid"),
         ("a-b_c", "A-BC"), ("paymentStore_Store_id", "PaymentstoreStoreId"), ("a__b", "AB"), ("", "")]


@pytest.mark.parametrize("name,expected", SNAKE)
def test_camel_to_snake(spark, name, expected):
    got = spark.createDataFrame([(name,)], "n string").select(names.camel_to_snake_col("n")).first()[0]
    assert got == expected


@pytest.mark.parametrize("name,expected", CAMEL)
def test_snake_to_camel(spark, name, expected):
    got = spark.createDataFrame([(name,)], "n string").select(names.snake_to_camel_col("n")).first()[0]
    assert got == expected


def test_rename_columns(spark):
    df = spark.createDataFrame([(1, 2)], "clientId int, homeAmount int")
    assert names.rename_columns(df).columns == ["client_id", "home_amount"]
    clash = spark.createDataFrame([(1, 2)], "aB int, a_b int")
    with pytest.raises(ValueError):
        names.rename_columns(clash)
