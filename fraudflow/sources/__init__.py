"""Readers of the payment tables and streams, and the message sinks."""
