"""Accounts that look like those of one person: names and addresses that differ by a typing error.

Two texts that are one typing error apart become equal when the right character is left out of
each. So every text is filed under itself and all texts with one character less, and only texts
filed together are compared. Addresses come first, each once, since few are alike. Names are then
filed under each address, so an address that very many accounts share needs no comparison of all.
Spark does not foresee how many rows the filing makes, so joins of filed texts always shuffle both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.functions.text import normalized


def typing_errors(a: Column, b: Column) -> Column:
    """0 for equal texts, 1 for one character inserted, left out, replaced or swapped with the next; else NULL."""
    places = F.sequence(F.lit(1), F.length(a) - 1)

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))

    edits = F.levenshtein(a, b, 2)
    one_swap = (edits == 2) & (F.length(a) == F.length(b)) & F.exists(places, lambda i: swapped(i) == b)
    return F.when(a == b, 0).when((edits == 1) | one_swap, 1)


def filed_under(text: Column) -> Column:
    """Hashes of the text and of all texts with one character less, each once."""
    places = F.sequence(F.lit(1), F.length(text) + 1)
    return F.array_distinct(
        F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    )


def likely_duplicate_customers(accounts: DataFrame) -> DataFrame:
    """Pairs of customers with a row each that are alike in name and address, and the fewest typing errors.

    Upper and lower case and surrounding white space do not matter. Rows without a name or an
    address are left out; rows with the same customer_id are one customer.
    """
    people = accounts.select("customer_id", normalized(F.col("name")).alias("name"), normalized(F.col("email")).alias("email"))
    people = people.where("customer_id is not null and name != '' and email != ''").distinct()
    emails = people.groupBy("email").agg(F.count(F.lit(1)).alias("rows"))
    filed = emails.select("email", F.explode(filed_under(F.col("email"))).alias("file"))
    others = filed.select(F.col("email").alias("other_email"), "file")
    near = filed.join(others.hint("merge"), "file").where("email < other_email").select("email", "other_email").distinct()
    near = near.withColumn("email_errors", typing_errors(F.col("email"), F.col("other_email"))).where("email_errors is not null")
    same = emails.where("rows > 1").select("email", F.col("email").alias("other_email"), F.lit(0).alias("email_errors"))
    pairs_of_emails = near.union(same)

    named = people.join(pairs_of_emails, "email").withColumn("file", F.explode(filed_under(F.col("name"))))
    needed = people.join(pairs_of_emails.select(F.col("other_email").alias("email")).distinct(), "email", "left_semi")
    other = needed.select(
        F.col("email").alias("other_email"), F.col("customer_id").alias("other_id"), F.col("name").alias("other_name"), F.explode(filed_under(F.col("name"))).alias("file")
    )
    # Within one address each pair would meet twice.
    once = (F.col("customer_id") < F.col("other_id")) | ((F.col("customer_id") > F.col("other_id")) & (F.col("email") != F.col("other_email")))
    errors = F.col("email_errors") + typing_errors(F.col("name"), F.col("other_name"))
    return (
        named.join(other.hint("merge"), ["other_email", "file"])
        .where(once)
        .select(F.least("customer_id", "other_id").alias("customer_id"), F.greatest("customer_id", "other_id").alias("other_customer_id"), errors.alias("errors"))
        .where("errors is not null")
        .groupBy("customer_id", "other_customer_id")
        .agg(F.min("errors").cast("int").alias("typing_errors"))
    )
