"""ledgerflow: fintech raw-to-mart data work expressed as Spark DataFrame jobs.

Raw JSON envelopes of customers, accounts, merchants, transactions, product
events and KYC applications are staged into typed current-state tables,
enriched into facts, kept as incremental and slowly changing history, and
summarised into finance, growth, product and risk reports. Landing ingest,
event export, data quality, diagnostics, retention and streaming jobs sit
alongside.
"""

__version__ = "0.1.0"
