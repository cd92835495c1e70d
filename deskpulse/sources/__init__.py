"""Readers and writers for the ticket tables and the flat extract."""
