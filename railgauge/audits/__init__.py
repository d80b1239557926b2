"""Data quality audits of feed deliveries and of records the transforms would silently drop."""
