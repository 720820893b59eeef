"""Accuracy of automated case counting and pallet type classification from pallet images."""
