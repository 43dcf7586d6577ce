"""Reconcile the sales system (CRM) with the building models."""
