SELECT item_a, item_b, n FROM cooc
