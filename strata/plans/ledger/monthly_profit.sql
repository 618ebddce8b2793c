SELECT month, sell, purchase, other, sell - purchase - other AS profit FROM profit
