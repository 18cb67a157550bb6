"""Order payment timeout detection and payment-receipt reconciliation."""
