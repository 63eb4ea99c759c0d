"""Graph algorithms over the transfers between accounts.

Iterative algorithms checkpoint their state to shared storage, so query plans stay short and a lost
executor costs at most the current iteration. Joins on an account are salted for high-degree
accounts to handle skew.
"""
