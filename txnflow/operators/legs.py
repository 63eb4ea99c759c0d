"""Split each transaction into an origin leg and a destination leg."""

from pyspark.sql import DataFrame

# Sort order of an account's legs: by step, then id, with the origin leg before the destination leg.
LEG_ORDER = ("step", "id", "is_dest")

# The same order as one numeric key, so Spark can use hash instead of sort-based aggregation.
LEG_SORT_KEY = f"step * {2**65} + CAST(id AS DECIMAL(20,0)) * 2 + int(is_dest)"


def explode_account_legs(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into two rows, with `side` set to 'orig' and 'dest'.

    `signed_amount` is the expected change in the account's balance. Money moves from origin to
    destination, except for cash-ins, where the direction is reversed.
    """
    return transactions.selectExpr(
        "*", "explode(array(false, true)) AS is_dest"
    ).selectExpr(
        "id",
        "step",
        "amount",
        "is_dest",
        "IF(is_dest, 'dest', 'orig') AS side",
        "IF(is_dest, namedest, nameorig) AS account",
        "IF(is_dest, nameorig, namedest) AS counterparty",
        "IF(is_dest, oldbalancedest, oldbalanceorg) AS old_balance",
        "IF(is_dest, newbalancedest, newbalanceorig) AS new_balance",
        "IF(is_dest = (type = 'CASH_IN'), -amount, amount) AS signed_amount",
    )
