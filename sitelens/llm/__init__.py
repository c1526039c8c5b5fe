"""Operators for preparing language-model training data: filters, de-duplication, scoring, packing."""

from sitelens.workers import ship_package

ship_package()
