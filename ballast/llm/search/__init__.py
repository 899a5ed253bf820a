"""Vector search: approximate nearest neighbours in `learned_index`, and exact maximum inner product in `inner_product`."""
