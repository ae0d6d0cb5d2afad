"""ledgerspark: a Spark engine for print-formatted accounting exports.

It turns decoded report grids (account ledgers, party ledgers, journal lists,
charts of accounts and headed tables) into typed tables, matches each ledger
entry to its customer or supplier, audits rejected rows and match rates, and
loads a star schema per tenant, in batch or as a file stream.
"""

__version__ = "0.1.0"
