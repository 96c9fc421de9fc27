"""Readers and writers for the transfer log, account lists, rate table and feature spec."""

from riskledger.sources.tables import (
    Tables,
    read_account_list,
    read_alerts,
    read_feature_spec,
    read_fx_rates,
    read_transfers,
)

__all__ = [
    "Tables",
    "read_account_list",
    "read_alerts",
    "read_feature_spec",
    "read_fx_rates",
    "read_transfers",
]
