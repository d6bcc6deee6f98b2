"""Readers: capture tables, the stored table and JSON body decoding."""
