"""Models trained on the order history: customer segments, late shipments, future spend and product categories."""
