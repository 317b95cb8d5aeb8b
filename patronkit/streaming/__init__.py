"""Tables maintained incrementally with Structured Streaming.

Orders can arrive days late and duplicate receipts at any time, so by default no pipeline uses a
watermark to drop late rows. Results match the batch jobs regardless of arrival order.
"""
