SELECT i, j, v FROM sparse_product
