select * exclude (strategy, differing) from compare_date_strategies where strategy = 'by_shape'
