'=[()]+|:\)|:\(|<3|\?{2,}|!{2,}'
